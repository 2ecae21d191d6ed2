"""Synthetic test documents, including junk and malformed text."""

import random
import re

import pyarrow
import pyarrow.parquet

from tests.comparison import collect_tuples
from tripmart.sources.inputs import create_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "text_hash",
    "row",
    "found_id",
    "count",
    "node",
    "first",
    "numbers",
    "start",
    "membership",
    "score",
    "a.b",
)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def make_words(seed, count, letters="abcdefghijklmnopqrstuvwxyzäé"):
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(3, 9))) for _ in range(count)]


def make_prose(seed, count, **options):
    """Generate ``count`` words of text, with ten words per sentence and two sentences per line."""
    words = make_words(seed, count, **options)
    sentences = [
        " ".join(words[start : start + 10]).capitalize() + "."
        for start in range(0, count, 10)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 2]) for start in range(0, len(sentences), 2)
    )


def apply_random_edits(text, seed, num_edits):
    rng, words = random.Random(seed), text.split(" ")
    for index, word in zip(
        rng.sample(range(len(words)), num_edits), make_words(f"edit {seed}", num_edits)
    ):
        words[index] = word
    return " ".join(words)


def make_junk_text(kind, seed, count=120):
    words = make_words(seed, count)
    return {
        "symbols": " ".join(f"{word}###" for word in words),
        "shouting": " ".join([f"{word.upper()}!!" for word in words[:20]] * 6),
        "menu": " | ".join(words),
        "stutter": " ".join(word for word in words[:6] for _ in range(20)),
    }[kind]


JUNK_KINDS = ("symbols", "shouting", "menu", "stutter")


def make_edge_case_documents():
    """Build a corpus with duplicate texts, rows and IDs, shared passages, nulls, periodic text, and very long texts and words."""
    article = make_prose("article", 300)
    passage = make_prose("passage", 70)
    documents = [(doc_id, make_prose(doc_id, 20 * doc_id)) for doc_id in range(1, 15)]
    documents += [(20 + n, article) for n in (3, 1, 2)] + [
        (30 + n, apply_random_edits(article, n, 2 * n)) for n in range(1, 16)
    ]
    documents += [
        (
            50 + n,
            f"{make_prose(f'head {n}', 7 * n)} {passage} {make_prose(f'tail {n}', 30)}",
        )
        for n in range(12)
    ]
    documents += [
        (70, None),
        (71, None),
        (72, ""),
        (73, " \t\n\v\f\r"),
        (74, "One"),
        (75, "oNE"),
        (76, "É"),
        (77, "é"),
    ]
    documents += [
        (None, article),
        (None, make_prose("nameless", 90)),
        (None, None),
        (-5, make_prose(3, 60).upper()),
    ]
    documents += [(80, make_prose("twice", 120))] * 2 + [
        (81, make_prose("same id", 90)),
        (81, make_prose("other text", 90)),
    ]
    documents += [
        (82, "a" * 101),
        (83, "b" * 5_000),
        (84, "to be " * 400),
        (85, "no\0break\xa0space\x1f😀 " * 30),
    ]
    documents += [
        (86, article.replace(" ", " \t")),
        (87, f"{make_prose('half', 60)}\n{make_prose('half', 60)}"),
    ]
    documents += [
        (2**62, f"{make_prose('long', 170_000)}\n{passage}"),
        (88, "".join(make_words("one word", 20_000))),
    ]
    random.Random(0).shuffle(documents)
    return documents


def sort_distinct_documents(documents):
    """Return the distinct documents sorted by ID, nulls last."""
    return sorted(
        set(documents),
        key=lambda document: (document[0] is None, document[0] or 0, document[1] or ""),
    )


def create_df(spark, rows, schema=DOCUMENTS_SCHEMA):
    """Create a multi-partition DataFrame with extra columns that test for name collisions."""
    extra_columns = (f"'own' AS `{name}`" for name in CONFLICTING_COLUMNS)
    return (
        create_dataframe(spark, rows, schema)
        .repartition(3)
        .selectExpr("*", *extra_columns)
    )


def write_table(spark, folder, name, rows, schema):
    pyarrow.parquet.write_table(
        create_df(spark, rows, schema).toArrow(),
        f"{folder}/{name}.parquet",
        row_group_size=25,
    )
    return str(folder)


def read_rows(data_dir, name, *columns):
    return collect_tuples(
        pyarrow.parquet.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
    )
