import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, part string, rank string"


def made_up_documents():
    """Invented rows: copies, near copies, shared passages, NULLs, odd white space, one very long text."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choice("abcdefghiklmnoprstuvé") for _ in range(rng.randint(2, 8))) for _ in range(400)]

    def prose(n):
        return " ".join(rng.choice(vocabulary) for _ in range(n))

    passage, base = prose(70), prose(300)
    texts = [prose(rng.randint(1, 200)) for _ in range(40)]
    texts += [base, base, base, base + " end", "Start " + base, base.upper()]
    texts += [prose(30) + "\n" + passage + "\t" + prose(20), passage, prose(9) + "  " + passage.replace(" ", "\n", 5)]
    texts += [None, None, "", " \n\t", "a", "a", "one two", "# $ % & | < > ** word\n" * 20, "same line here\n" * 40]
    texts += [prose(6000), "x" * 5000, "nbsp inside   em\x1cfs", "<|endoftext|> it's 12 o'clock, Émilé!"]
    rows = []
    for i, text in enumerate(texts):
        source = [None, "web", "web", "web", "books", "wiki"][i % 6]
        rows.append((i * 3 + 1, text, rng.choice(["en", "de", None]), source, None, "x", "y", None))
    return rows


@pytest.fixture(scope="session")
def documents():
    return made_up_documents()


@pytest.fixture(scope="session")
def docs(spark, documents):
    return spark.createDataFrame(documents, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def odd_docs(spark, documents):
    """The same with repeated rows, repeated ids and NULL ids."""
    extra = [documents[3], documents[3], (4, "another text under a known id", "en", "web", 1, None, None, None),
             (None, documents[40][1], "en", "web", 1, None, None, None), (None, None, None, None, None, None, None, None)]
    return spark.createDataFrame(documents + extra, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
