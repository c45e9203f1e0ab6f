import random

import pytest

SYLLABLES = "ka lo mi ren tas vu pol sher dan qui".split()


def prose(seed, words):
    """Made-up words; the same seed gives the same text."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(SYLLABLES, k=draw.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="session")
def table(spark):
    """Builds documents with a column whose name an operator also uses inside."""
    def build(rows):
        return spark.createDataFrame([(i, t, "x") for i, t in rows],
                                     "doc_id bigint, text string, version string")
    return build


ODD_TEXTS = [None, "", "  \n\t ", "word", "Ärger öffnet Türen 😀", "a  b   c", "same same same " * 300]


@pytest.fixture(scope="session")
def odd_rows():
    """NULL, empty, blank, short, long and repeated rows, also without an id."""
    rows = list(enumerate(ODD_TEXTS)) + [(None, "no number here"), (None, None)]
    return rows + [(3, "word"), (4, "another text with the same number")]
