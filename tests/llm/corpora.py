"""Small test corpora. All text is synthetic."""

import random
from pathlib import Path
from string import ascii_lowercase

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support.frames import make_df

# Syllables for three synthetic languages.
SYLLABLES = {
    "en": "th er an in ed or sh ly ea ou nd".split(),
    "de": "ein ung sch keit ge ü lich tz ach ß".split(),
    "fr": "eau é ment ç oi que è aux ier elle".split(),
}
SCHEMAS = {
    "documents": pa.schema(
        [
            ("doc_id", pa.int64()),
            ("text", pa.string()),
            ("lang", pa.string()),
            ("source", pa.string()),
            ("n_chars", pa.int64()),
        ]
    ),
    "labels": pa.schema([("doc_id", pa.int64()), ("toxic", pa.int32())]),
    "benchmark": pa.schema([("item_id", pa.int64()), ("text", pa.string())]),
    "pages": pa.schema([("page_id", pa.int64()), ("url", pa.string())]),
}
# Names that the operators use for temporary columns, plus some that need escaping.
CLASHING_NAMES = (
    "row key weight range serial leaf path lot address possible measured features excepted"
    " fingerprint bucket node segment origin term query span calibrates fold _match _salt a.b c`d"
).split()


def generate_prose(seed: int, num_words: int, lang: str = "en") -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join(words)


def generate_gibberish(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(ascii_lowercase, k=rng.randint(2, 9)))
        for _ in range(num_words)
    )
    return " ".join(words)


def documents(spark, texts):
    """Build a documents DataFrame, using each text's index as its `doc_id`."""
    return make_df(spark, "doc_id bigint, text string", list(enumerate(texts)))


def with_clashing_columns(df):
    extra_columns = (
        f"'theirs' AS `{name.replace('`', '``')}`" for name in CLASHING_NAMES
    )
    return df.selectExpr("*", *extra_columns)


def preserves_clashing_columns(df, *replaced_columns: str) -> bool:
    arrow_table = df.toArrow()
    checked_columns = (name for name in CLASHING_NAMES if name not in replaced_columns)
    return all(
        set(arrow_table[name].to_pylist()) == {"theirs"} for name in checked_columns
    )


def write_corpus(folder: Path, extra_columns=(), **tables: list[tuple]) -> str:
    """Write row tuples to a corpus folder and return its path. Omitted tables are left empty."""
    for name, schema in SCHEMAS.items():
        records = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        table = pa.Table.from_pylist(records, schema)
        for column in extra_columns:
            table = table.append_column(column, pa.repeat("theirs", len(table)))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def read_rows(folder: str, name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{folder}/{name}.parquet", columns=list(columns))
    return list(zip(*(column.to_pylist() for column in table.columns)))


def build_edge_case_tables() -> dict[str, list[tuple]]:
    """Build corpus tables with nulls, empty and very long texts, ties and duplicate rows."""
    languages = list(SYLLABLES)
    normal_docs = [
        (n, generate_prose(n, 60, languages[n % 3]), languages[n % 3], f"src{n % 5}")
        for n in range(90)
    ]
    edge_case_docs = [
        (100, None, None, None),
        (101, "", "en", "src0"),
        (102, " \n\t", None, "src0"),
        (103, "12345 !!!", "en", None),
        (104, "😀 É名 " + generate_prose(104, 60_000), "en", "src1"),
        (105, "a" * 20_000, "en", "src1"),
        (106, generate_prose(106, 40), "en", "src2"),
        (106, generate_prose(107, 40), "en", "src2"),
        (None, generate_prose(108, 40), "en", "src2"),
        (None, None, None, None),
        (110, normal_docs[3][1].upper(), "en", "src3"),
        (111, "mail kim@x.example, token = 'abcdef0123456789abcdef0123'", "en", "src4"),
    ]
    return {
        "documents": [*normal_docs, *normal_docs[:2], *edge_case_docs],
        "labels": [
            *((n, int(n % 7 == 0)) for n in range(60)),
            (0, 0),
            (None, 1),
            (100, None),
        ],
        "benchmark": [
            (1, normal_docs[9][1]),
            (1, None),
            (None, normal_docs[12][1]),
            (2, ""),
            (2, ""),
        ],
        "pages": [
            (1, None),
            (2, ""),
            (None, "http://spam.com/"),
            *[(3, "a://" + "b/" * 3000)] * 2,
        ],
    }
