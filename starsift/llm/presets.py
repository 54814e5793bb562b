"""Configuration presets shared by the built-in queries and the corpus pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.llm.mixing import MixtureConfig, Weights
from starsift.llm.url_filter import ALLOW, BLOCK, Rule

QUALITY_VOCABULARY = "piece_bpe_32k.model"
TRAINING_VOCABULARY = "byte_bpe_50k.json"
END_ID = 0
CONTEXT_TOKENS = 4096

MIXTURE_CONFIG = MixtureConfig(
    domain_of_source={
        **dict.fromkeys(["src11", "src12", "src13", "src14"], "forums"),
        **dict.fromkeys(["src15", "src16", "src17"], "papers"),
        **dict.fromkeys(["src18", "src19"], "books"),
    },
    default_domain="web",
    domains=Weights({"web": 0.5, "forums": 0.15, "papers": 0.15, "books": 0.2}),
    languages=Weights({"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}, default=0.02),
    corpus_share=0.8,
    max_epochs=2,
    seed=42,
)

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)

TRUSTED_DOMAINS = ("example.org",)
BLOCKED_DOMAINS = tuple(
    f"{site}.example.{tld}"
    for site in (
        "ads-track",
        "adult-x",
        "casino-win",
        "cheap-pills",
        "free-bets",
        "spam-farm",
    )
    for tld in ("com", "net", "org")
)


def seed_domains(spark: SparkSession) -> DataFrame:
    """Return the link graph's seed domains with columns ``domain`` and ``is_trusted``."""
    domains = spark.tvf.explode(F.lit([*TRUSTED_DOMAINS, *BLOCKED_DOMAINS])).toDF(
        "domain"
    )
    return domains.withColumn("is_trusted", F.col("domain").isin(*TRUSTED_DOMAINS))
