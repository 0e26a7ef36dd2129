"""Small input tables covering the anticipated edge cases and data quality issues in a delivery.

All codes, names and malformed values are synthetic test data.
"""

import datetime as dt
import math
from random import Random

from tests.support import month

PRACTICES = [f"P{i:02d}" for i in range(12)]
EDGE_CASE_PRACTICE_CODES = [
    "p01",
    "P01 ",
    " ",
    'say "hi", there',
    "two\nlines",
    "#7",
    "é",
    "￮",
    "😀",
    "a\\",
]
MISSING_VALUES = [None, "", "NA", "#N/A N/A", "-1.#QNAN"]
EDGE_CASE_MONTHS = [
    "202301",
    "2023-1",
    "2023-01-15",
    "2023-2-3",
    "2023-02-30",
    "2023-13",
    "202300",
    "1899-12",
    "01/2023",
    " 2023-01",
    "2023-01\n",
    "2023",
    "２０２３-01",
    "2023-01-00",
    "2023-01-15T00",
]
EDGE_CASE_NUMBERS = [
    "0",
    "-3",
    "2.5",
    " +3.5 ",
    "1e1",
    ".5",
    "7.",
    "-0",
    "1,040",
    "<5",
    "inf",
    "Infinity",
    "7d",
    "0x10",
    "1e999",
    "１２",
    "\t4",
    "4\n",
    "+",
    ".",
    "1 2",
    " ",
    "NAN",
]
DRUG_CODES = [f"0501{i:02d}0A0AXXAXA" for i in (1, 2, 3, 9, 10, 13)] + [
    "0205010A0AXXAXA"
]
EDGE_CASE_DRUG_CODES = [
    "0501",
    "05010",
    "501010A0AXXAXA",
    " 0501010A0AXXAXA",
    "0501010a0axxaxa",
    "0501990",
]
DESCRIPTIONS = [
    "tablets",
    ' padded, "quoted", and more ',
    "back\\slash",
    "cr\r\nlf",
    None,
    "NULL",
]
AGE_SEX_BANDS = [(band, sex) for band in ("0-4", "15-34", "75+") for sex in "FM"]

FILES = {
    "plain.csv": [
        "Practice,Month,BNF_CODE,Description,Items",
        'P00,2025-01,0501010A0AXXAXA,"syrup ""Kids"", sugar free",12',
        'P01,2024-12,0501010A0AXXAXA,"ends in a quote""",7',
        '"P02","2025-01","0501011",""," 3 "',
        "",
        " ",
        "P00,,0501020A0AXXAXA,back\\,NA",
        "Practice,Month,BNF_CODE,Description,Items",
        "#7,2025-01,0501020A0AXXAXA,é😀,<5",
        "P03,2025-01,0501020A0AXXAXA",
        ",,,,",
        "P01,2025-01,0205010A0AXXAXA,other chapter,4",
    ],
    "reordered [1] (50%) {a}*+é.csv": [
        'Items,"Practice",BNF_CODE',
        "5,P01,0501010",
        "6, P01,0501",
    ],
    "no code.csv": [
        "practice_code,month,items,ITEMS,a.b`c,",
        "NEW,202502,9,1,x,y",
        "NULL,202502,2",
    ],
    "twice named.csv": [
        "Practice,practice_code,Items,Items,bnf_code",
        "P04,P05,1,2,0501",
    ],
    "empty surplus.csv": [
        "Practice,Month,BNF_CODE,Items",
        "P00,2025-01,0501,1",
        "P00,,0501,1,",
    ],
    "header only.csv": ["Practice,Month,BNF_CODE,Items"],
    "null header.csv": [None, "a line that the file cannot have"],
    "empty header.csv": [""],
    "unlisted.csv": ["Practice,Month,BNF_CODE,Items", "P00,2025-01,0501,1000"],
    "sizes.csv": [
        "Source,ListSize,Practice",
        "x,1000,P00",
        "x,900,P01",
        "x,950,P01",
        "x,bad,P02",
    ],
    "dated sizes.csv": [
        "Practice,Month,ListSize",
        "P00,,800",
        "NEW,202502,50",
        ",202502,10",
    ],
}
MANIFEST_ENTRIES = [
    ("2025-01", "plain.csv", "prescribing"),
    ("2025-01", "reordered [1] (50%) {a}*+é.csv", "prescribing"),
    ("NA", "reordered [1] (50%) {a}*+é.csv", "prescribing"),
    (None, "no code.csv", "prescribing"),
    ("2024-12", "twice named.csv", "prescribing"),
    ("2025-01", "empty surplus.csv", "prescribing"),
    ("2025-01", "header only.csv", "prescribing"),
    ("2025-01", "null header.csv", "prescribing"),
    ("2025-01", "empty header.csv", "list_size"),
    ("#2025-01", "unlisted.csv", "prescribing"),
    ("2025-01", "sizes.csv", "list_size"),
    ("2025-01", "sizes.csv", "Prescribing"),
    ("2025-03", "dated sizes.csv", "list_size"),
    ("2025-03", "dated sizes.csv", "prescribing"),
    ("2025-01", "never came.csv", None),
    ("2025-01", "", "prescribing"),
    ("2025-01", None, "list_size"),
]


def make_edge_case_tables():
    rng = Random(7)

    def maybe_corrupt(value, edge_cases, probability=0.06):
        return (
            rng.choice([*edge_cases, *MISSING_VALUES])
            if rng.random() < probability
            else value
        )

    def sample_timestamp(month_no, delay_months):
        month_start = dt.datetime.combine(
            month(month_no + rng.choice(delay_months), 2022), dt.time()
        )
        return month_start + rng.choice([0, -1, 10**12]) * dt.timedelta(microseconds=1)

    prescribing, list_sizes, population = [], [], []
    for i, practice in enumerate(PRACTICES):
        for month_no in range(1, 37):
            month_str = f"{month(month_no, 2022):%Y-%m}"
            base_items = 5 + 2 * i + (20 if i % 3 == 0 and month_no > 20 else 0)
            for drug_code in rng.sample(
                DRUG_CODES, rng.choice([0, 3, 3, 4, 4, 4, 4, 4, 4, 4, 4, 4])
            ):
                row = (
                    maybe_corrupt(practice, EDGE_CASE_PRACTICE_CODES),
                    maybe_corrupt(month_str, EDGE_CASE_MONTHS),
                    maybe_corrupt(drug_code, EDGE_CASE_DRUG_CODES),
                    maybe_corrupt(
                        str(base_items + rng.randrange(6)), EDGE_CASE_NUMBERS, 0.1
                    ),
                    rng.choice(DESCRIPTIONS),
                    rng.choice([28.0, 0.1, None]),
                    rng.choice([1.25, 3.1, 8.0, None, math.nan, math.inf]),
                )
                for _ in range(rng.choice([1] * 15 + [2])):
                    prescribing.append(
                        (*row, sample_timestamp(month_no, [-1, 2, 2, 2, 3, 13]))
                    )
            for _ in range(rng.choice([0, 2, 3] + [1] * 20)):
                list_size = maybe_corrupt(
                    str(1000 + 300 * i + rng.randrange(9)),
                    [*EDGE_CASE_NUMBERS, "30000"],
                )
                join_key = maybe_corrupt(
                    practice, EDGE_CASE_PRACTICE_CODES
                ), maybe_corrupt(month_str, EDGE_CASE_MONTHS)
                list_sizes.append(
                    (*join_key, list_size, sample_timestamp(month_no, [0, 0, 1, 9]))
                )
            for band, sex in [*AGE_SEX_BANDS, ("unknown", "U")] if i != 5 else []:
                patients = rng.choice([None, -2, 0, *range(50, 60 + i * len(band))])
                raw_month = rng.choice([month_str] * 9 + EDGE_CASE_MONTHS[:6])
                population.append((practice, raw_month, band, sex, patients))
    for practice in [None, "NA", *EDGE_CASE_PRACTICE_CODES, "P00"]:
        for month_str in [None, "", "2023-01", "202301", "2023-01-15"]:
            list_sizes.append(
                (
                    practice,
                    month_str,
                    rng.choice(["900", "900.0"]),
                    sample_timestamp(13, [0]),
                )
            )
            prescribing.append(
                (
                    practice,
                    month_str,
                    DRUG_CODES[0],
                    "4",
                    None,
                    None,
                    None,
                    sample_timestamp(13, [2]),
                )
            )

    successors = {"P00": "P01", "P01": "P02", "P03": "GONE", "P04": "P04", "P05": "P06"}
    successors |= {"P06": "P07", "P07": "P06", "é": "P00", "😀": "NA"}
    registered_codes = [*PRACTICES[:-1], "é", "😀", "NA"]
    icb_codes = [None, "NA", "A", "A", "B", "B"]
    practice_moves = [
        (
            change_id,
            rng.choice(PRACTICES[:6]),
            rng.choice(
                [None, *(month(i, 2022) for i in (1, 9, 20, 30)), dt.date(2023, 8, 2)]
            ),
            rng.choice([None, "N1"]),
            rng.choice(icb_codes),
            sample_timestamp(rng.choice([1, 12, 30]), [0]),
        )
        for change_id in range(70)
    ]
    imd_scores = [1.0, 2.0, 2.0, 2.0, 2.0, 0.0, -1.0, 9.5, None, math.nan, math.inf]
    lines = [(name, line) for name, (_, *body) in FILES.items() for line in body]
    return {
        "prescribing": prescribing,
        "list_sizes": list_sizes,
        "population": population,
        "age_sex_weights": [
            (*band, 0.25 * i) for i, band in enumerate(AGE_SEX_BANDS, 1)
        ],
        "imd_lookup": [
            *zip(PRACTICES, [1, 1, 5, 5, 2, 3, None, 0, 9]),
            *[("P00", 4), ("P02", 5), ("P02", None), (None, 2), ("N/A", 3), ("é", 1)],
        ],
        "practices": [
            (
                code,
                rng.choice([None, "NA", f"Surgery {code}"]),
                rng.choice([None, "N1", "N2", "N3"]),
                rng.choice(icb_codes),
                rng.choice([None, "nowhere", *[f"L{i % len(imd_scores)}"] * 9]),
                None,
                successors.get(code),
            )
            for i, code in enumerate(registered_codes)
        ],
        "practice_moves": practice_moves,
        "lsoa_scores": [(f"L{i}", score) for i, score in enumerate(imd_scores)],
        "drug_codes": [
            (code, "a drug", chemical, route, is_broad_spectrum)
            for code, chemical, route, is_broad_spectrum in zip(
                DRUG_CODES,
                ["one", "NA", None, "two", "two", "three", "four"],
                ["oral", "oral", "oral", "oral", "oral", None, "oral"],
                [True, False, None, True, False, True, None],
            )
        ],
        "manifest": [
            (
                entry_no,
                month_str,
                rng.choice([None, "", *["https://files.example/x"] * 5]),
                name,
                file_type,
            )
            for entry_no, (month_str, name, file_type) in enumerate(MANIFEST_ENTRIES, 1)
        ][::-1],
        "raw_files": [
            (name, FILES[name][0], sample_timestamp(40, range(9))) for name in FILES
        ],
        "raw_lines": [(3 * i - 20, name, line) for i, (name, line) in enumerate(lines)][
            ::-1
        ],
    }
