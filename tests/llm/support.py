"""Made-up documents, and plain Python versions of what the operators compute."""

import os
import re
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from random import Random
from unittest import mock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickflow.llm import exchange
from clickflow.sources.frames import create_small_dataframe

# Names that the operators use for their own columns, and some that need quoting.
CONFLICTING_COLUMN_NAMES = """
    node digest copies label size rank key home tie row end spans paths first_id n_bytes leads id
    vector items _key _part _parts _key_hash _slice _0 a.b x`y
""".split()


def generate_text(random: Random, n_words: int) -> str:
    """Sentences of invented words, a line break after some of them."""
    text, opening = "", True
    for _ in range(n_words):
        word = "".join(
            random.choices(["ba", "ko", "ri", "ten", "sul", "mi", "dor", "we"], k=4)
        )
        word = (
            random.choice(["the", "of", "and", "in"]) if random.random() < 0.3 else word
        )
        gap = random.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0]
        text += (word.capitalize() if opening else word) + gap
        opening = gap.startswith(".")
    return text.rstrip(" ,.\n") + "."


def replace_random_words(random: Random, text: str, n_edits: int) -> str:
    """The text with some words replaced."""
    words = text.split(" ")
    for position in random.sample(range(len(words)), n_edits):
        words[position] = f"edit{random.randrange(10**6)}"
    return " ".join(words)


def words_of(text: str | None) -> list[str]:
    """The runs of anything but ASCII white space."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """A table of (doc_id, text)."""
    return create_small_dataframe(spark, rows, "doc_id bigint, text string").coalesce(3)


def add_conflicting_columns(df: DataFrame, *more: str) -> DataFrame:
    """The table with extra columns, each of which holds its own name."""
    return df.select(
        "*", *[F.lit(name).alias(name) for name in [*CONFLICTING_COLUMN_NAMES, *more]]
    )


def assert_conflicting_columns_preserved(rows: Sequence) -> None:
    """The extra columns of `with_clashes` came through."""
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES)


@contextmanager
def relayed_buckets(spark: SparkSession) -> Iterator[None]:
    """Make some thousand words travel like those of a huge corpus: in many buckets, by relays."""
    with mock.patch.multiple(
        exchange, MOST_BUCKET_RECORDS=2_000, MOST_DIRECT_BUCKETS=1
    ):
        assert exchange.plan_buckets(spark, 20_000) == (4, 3)
        yield


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Rows in an order that does not mind nulls."""
    return sorted(map(tuple, rows), key=repr)


def get_component_min_ids(
    ids: Sequence[int | None], links: Iterable[tuple[int, int]]
) -> list:
    """For each position, the smallest id that links between positions reach."""
    groups = [{position} for position in range(len(ids))]
    for one, other in links:
        if groups[one] is not groups[other]:
            merged = groups[one] | groups[other]
            for position in merged:
                groups[position] = merged
    return [
        min((ids[k] for k in group if ids[k] is not None), default=None)
        for group in groups
    ]


def encode_with_reference_tokenizer(
    name: str, end_id: int, texts: Iterable[str | None]
) -> list[list[int]]:
    """Each whole text encoded by the tokenizer library itself."""
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [end_id]
        for text in texts
    ]
