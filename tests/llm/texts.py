"""Small test corpora. All words and documents are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiouéö"]
# Names that collide with the operators' internal columns, plus one that needs quoting.
CLASHING_COLUMNS = (
    "doc",
    "doc_copy",
    "gone",
    "item",
    "bucket",
    "lines",
    "first",
    "fields",
    "leaks",
    "rejected_host",
    "a.b",
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\r\x0b\x0c ",
    "one",
    "  Leading and  doubled   spaces ",
    "It's O'Neil's, isn't it... a.b,c 3.14 1,000",
    "<|endoftext|> a<|startoftext|>b <|ENDOFTEXT|> <s> </s> <unk>",
    "İSTANBUL ΟΔΟΣ Straße ǅ e\u0301 \u0301x ﬁn",
    "a\xa0 b\xa0  c \u2003 d\u3000 e\u2581 f \u2581g\x85  h\x1c  i\u2028 ",
    "日本語のテキスト、です。 😀👩\u200d👩\u200d👧 \x00 \ufffd \U0010ffff",
    "line one\r\nline one\r\n\n\nend\n",
]


def generate_text(seed: object, num_words: int) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: object, num_replacements: int = 1) -> str:
    """Return the text with ``num_replacements`` randomly chosen words replaced."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = "x" + "".join(rng.choices(SYLLABLES, k=2))
    return " ".join(words)


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable | None = None,
    **extra_columns: list,
) -> DataFrame:
    texts = list(texts)
    columns = {
        "doc_id": pa.array(ids or range(len(texts)), pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    return spark.createDataFrame(
        pa.table(
            columns
            | {
                name: pa.array(values, pa.string())
                for name, values in extra_columns.items()
            }
        )
    )


def with_clashing_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in (*CLASHING_COLUMNS, *extra_names)}
    )


def clashing_columns_preserved(df: DataFrame) -> bool:
    table = df.toArrow()
    return all(set(table[name].to_pylist()) == {"mine"} for name in CLASHING_COLUMNS)


def make_edge_case_rows(
    long_words: int = 120_000,
) -> list[tuple[int | None, str | None]]:
    """Return (ID, text) rows including a very long text, null IDs, a duplicate row, and two texts sharing an ID."""
    duplicate_text = generate_text("twice", 30)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (-5, generate_text("long", long_words)),
        (2**62, duplicate_text),
        (2**62, duplicate_text),
    ]
    return rows + [
        (None, generate_text("no id", 25)),
        (None, None),
        (77, generate_text("either", 20)),
        (77, generate_text("or", 20)),
    ]


def make_edge_case_documents(
    spark: SparkSession, *output_columns: str, long_words: int = 120_000
) -> DataFrame:
    """Build a DataFrame from ``make_edge_case_rows``, adding columns that collide with internal and output columns."""
    ids, texts = zip(*make_edge_case_rows(long_words), strict=True)
    return with_clashing_columns(
        documents(spark, texts, ids), *output_columns
    ).repartition(3)
