"""Small test corpora and DataFrame helpers. All text is synthetic."""

from random import Random

from trainfeed.runtime import create_local_dataframe

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu za".split()
# Column names that the operators use for intermediate results and output.
CONFLICTING_COLUMNS = """
    score rank version row first node digest start length position spans cut size ids offset count
    failures licenses found name label features kept class_id value words n_words tree payload
""".split()


def generate_text(seed, n_words, syllables=SYLLABLES, line_words=None):
    rng = Random(seed)
    words = [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    ]
    line_size = line_words or max(1, n_words)
    return "\n".join(
        " ".join(words[i : i + line_size]) for i in range(0, n_words, line_size)
    )


def edited(text, *positions, word="changed"):
    words = text.split(" ")
    for position in positions:
        words[position] = f"{word}{position}"
    return " ".join(words)


VERY_LONG_TEXT = generate_text("long", 60_000, line_words=90)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\r "),
    (4, "Émile  naïve ÉCOLE, 中文。🙂\x00\r\n\n é it's <|endoftext|> İ. "),
    (5, VERY_LONG_TEXT),
    (6, generate_text("twice", 60)),
    (6, generate_text("twice", 60)),
    (7, generate_text("one id", 60)),
    (7, generate_text("two texts", 60)),
    (None, generate_text("no id", 60)),
    (None, None),
    (-(2**63), "x" * 5_000),
    (2**63 - 1, "end"),
]


def create_docs_df(spark, rows, partitions=3):
    return create_local_dataframe(spark, rows, "doc_id long, text string").repartition(
        partitions
    )


def add_conflicting_columns(df):
    """Add columns whose names collide with those used by the operators."""
    names = [name for name in [*CONFLICTING_COLUMNS, "a.b"] if name not in df.columns]
    return df.selectExpr("*", *(f"'{name}' AS `{name}`" for name in names))


def collect_sorted_tuples(df, *columns):
    return sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def sort_rows(rows):
    return sorted(rows, key=repr)
