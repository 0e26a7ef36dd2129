"""Statistical models that are fitted with Spark over all practices."""
