"""Run a corpus job on a directory of input tables and write the result as Parquet."""

import argparse

from ratewatch.llm import jobs
from ratewatch.session import build_session
from ratewatch.sources.outputs import write_parquet

JOBS = {
    "languages": jobs.predicted_languages,
    "mix": jobs.words_taken_by_mix,
    "contamination": jobs.contamination_report,
    "quality": jobs.quality_report,
    "urls": jobs.url_verdicts,
    "token-counts": jobs.token_counts,
    "spot-signatures": jobs.spot_signature_classes,
    "simhash": jobs.simhash_components,
    "chat": jobs.formatted_conversations,
}


def main() -> None:
    parser = argparse.ArgumentParser(
        prog="python -m ratewatch.llm", description=__doc__
    )
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("data_dir", help="folder of the input tables")
    parser.add_argument("output", help="Parquet folder to overwrite")
    options = parser.parse_args()
    n_rows = write_parquet(
        JOBS[options.job](build_session(), options.data_dir), options.output
    )
    print(f"{options.output}: {n_rows} rows")


if __name__ == "__main__":
    main()
