"""Helpers for building small test corpora. All text is synthetic."""

import random
from string import ascii_lowercase

import duckdb

from tests.support.frames import create_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "count row score label start spans shard digest component original n_tokens tie lot key block A.b".split()


def documents(spark, texts, num_partitions=3):
    """Create a documents DataFrame, using each text's index as its id."""
    return create_df(spark, DOCUMENTS_SCHEMA, list(enumerate(texts))).repartition(
        num_partitions
    )


def with_conflicting_columns(df):
    return df.selectExpr(
        "*",
        *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS),
        "map('k', 1) AS tags",
    )


def make_edge_case_documents(spark, *texts):
    """Create edge-case documents, followed by ``texts`` starting at id 5.

    Ids 0 to 2 have null or blank text, 3 is duplicated, 4 has two different texts and one row has a null id.
    """
    edge_cases = [
        (0, None),
        (1, ""),
        (2, " \t\n"),
        (3, "twice"),
        (3, "twice"),
        (4, "a loser"),
        (4, "a winner"),
        (None, "x"),
    ]
    return with_conflicting_columns(
        create_df(
            spark, DOCUMENTS_SCHEMA, [*edge_cases, *enumerate(texts, start=5)]
        ).repartition(3)
    )


def sql_rows(query, directory, *tables):
    with duckdb.connect() as connection:
        for name in tables:
            connection.read_parquet(f"{directory}/{name}.parquet").create_view(name)
        return connection.sql(query).fetchall()


class TextGenerator(random.Random):
    """Generate synthetic words with a Zipf-like frequency distribution."""

    def __init__(self, seed=0, size=3_000):
        super().__init__(seed)
        self.vocabulary = [
            "".join(self.choices(ascii_lowercase, k=self.randint(4, 11)))
            for _ in range(size)
        ]
        self._weights = [1 / rank for rank in range(10, size + 10)]

    def words(self, count):
        return self.choices(self.vocabulary, self._weights, k=count)

    def text(self, count):
        return " ".join(self.words(count))

    def edited(self, text, num_edits):
        """Return the text with ``num_edits`` randomly chosen words replaced."""
        words = text.split()
        for position in self.sample(range(len(words)), num_edits):
            words[position] = f"{self.choice(self.vocabulary)}{self.randrange(10**6)}"
        return " ".join(words)
