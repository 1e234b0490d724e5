"""Helpers for building small test corpora. All text is synthetic."""

import random

DOCUMENT_SCHEMA = "doc_id bigint, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "a",
    "12 34 !?",
    "\x00",
    "😀 梦 é   x",
    "x" * 3_000,
    "long text " * 30_000,
]
# Names that the operators use for their intermediate columns.
CONFLICTING_COLUMNS = "a b cell class_id draw epoch key label origin rank score size span term tokens".split()


def vocabulary(syllables, size=300, seed=0):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(size)
    ]


WORDS = vocabulary("ka ne ri ba fe gu ha ze wa ye ven bar")


def prose(seed, length=80, words=WORDS):
    """Generate eight-word sentences with a Zipf-like word distribution."""
    sampled_words = random.Random(seed).choices(
        words, [1 / rank for rank in range(3, len(words) + 3)], k=length
    )
    return " ".join(word + "." * (i % 8 == 7) for i, word in enumerate(sampled_words))


def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), DOCUMENT_SCHEMA)


def labels(spark, values, label_type="int"):
    return spark.createDataFrame(
        list(enumerate(values)), f"doc_id bigint, label {label_type}"
    )


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'other' AS {name}" for name in CONFLICTING_COLUMNS))


def values(spark, texts, column):
    """Evaluate ``column`` for each text with conflicting columns present, returning results in input order."""
    rows = (
        with_conflicting_columns(documents(spark, texts))
        .select("doc_id", column)
        .collect()
    )
    return [value for _, value in sorted(rows)]
