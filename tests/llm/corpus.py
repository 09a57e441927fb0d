"""Helpers for building small test corpora. All texts are synthetic."""

import os
import random
import re
import string

from tests.helpers import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, source string"

# Names that the operators use for internal or output columns.
CONFLICTING_COLUMNS = """key row text_hash block bits possible count size slot shard score digest node position
    offset kept n_tokens stream _range _route""".split()

EDGE_CASE_ROWS = [
    (1, None, "web"),
    (2, "", "web"),
    (3, " \t\r\n", None),
    (None, "a text without an id", "books"),
    (None, None, None),
    (4, "a row that comes twice", "web"),
    (4, "a row that comes twice", "web"),
    (5, "one id with two texts", "books"),
    (5, "and this is the other of them", "books"),
    (-(2**63), "Ünïcödé ΣΟΦΟΣ 字 🙂\u00a0e\u0301 \x00 <|endoftext|>", "web"),
    (2**63 - 1, "x" * 20_000, "web"),
]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def random_text(seed: int, num_words: int) -> str:
    """Generate random text with a skewed word frequency distribution."""
    rng = random.Random(seed)
    return " ".join(f"w{int(20_000 ** rng.random())}" for _ in range(num_words))


def replace_words(text: str, num_edits: int, seed: int) -> str:
    """Replace ``num_edits`` randomly chosen words in ``text``."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.getrandbits(40)}"
    return " ".join(words)


def documents(spark, rows, clashing: bool = False):
    """Create a multi-partition DataFrame of documents, optionally with conflicting column names."""
    docs = make_df(spark, DOCUMENT_SCHEMA, rows).repartition(3)
    return docs.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS if clashing)
    )


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def whitespace_tokens(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def alphanumeric_tokens(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def shingle_set(tokens: list[str], width: int) -> set[tuple]:
    return {
        tuple(tokens[n : n + width])
        for n in range(max(len(tokens) - width + 1, bool(tokens)))
    }
