"""Corpus table reader and training set configuration."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.expressions import nested_literal
from starmart.llm.mixing import Share

SHARDS = 24

# Maps each curated source to its domain. All other sources default to "web".
DOMAINS = {
    "src1": "books",
    "src2": "books",
    "src3": "books",
    "src4": "news",
    "src5": "news",
    "src6": "news",
    "src7": "news",
    "src8": "encyclopedia",
    "src9": "encyclopedia",
}
_LANGUAGE_WEIGHTS = {"en": Share(55), "de": Share(15), "fr": Share(15), "es": Share(15)}
# Target weights by domain and language. Sources within a language are weighted equally.
MIXTURE = Share(
    children={
        "web": Share(50, _LANGUAGE_WEIGHTS),
        "books": Share(20, _LANGUAGE_WEIGHTS),
        "news": Share(15, _LANGUAGE_WEIGHTS),
        "encyclopedia": Share(15, _LANGUAGE_WEIGHTS),
    }
)


def mixture_levels() -> list[Column | str]:
    """Return the grouping columns of the `MIXTURE` hierarchy: domain, language and source."""
    domain = F.coalesce(
        nested_literal(DOMAINS, "map<string,string>")[F.col("source")], F.lit("web")
    )
    return [domain, "lang", "source"]


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a corpus table from Parquet: `documents`, `labels`, `benchmark` or `pages`."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table_name}.parquet")
