"""Detect, repair and mask company keys and personal document numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    lpad,
    ltrim,
    regexp_count,
    regexp_replace,
    substring,
    when,
)

from firmlake.schemas import KEY_LENGTH

# Mask format: three asterisks, the document's last six characters, then two asterisks.
MASK_PREFIX = "***"
MASK_SUFFIX = "**"
VISIBLE_CHARACTERS = 6

# A personal document number in free text, plain or as ddd.ddd.ddd-dd; captures the visible suffix.
_PERSONAL_DOCUMENT = r"(?<!\d)(?:\d{5}(\d{6})|\d{3}\.\d{3}\.(\d{3}-\d{2}))(?!\d)"

_MAX_FOREIGN_RANK = 2**31 - 1


def is_masked(document: Column) -> Column:
    """Check whether a document is already masked."""
    return document.startswith(MASK_PREFIX)


def mask_document(document: Column) -> Column:
    """Mask all but a document's suffix. Idempotent: null and masked values are left unchanged."""
    visible_suffix = substring(document, -VISIBLE_CHARACTERS, VISIBLE_CHARACTERS)
    masked = concat(lit(MASK_PREFIX), visible_suffix, lit(MASK_SUFFIX))
    return when(is_masked(document), document).otherwise(masked)


def is_foreign(document: Column) -> Column:
    """Check whether a raw document is all nines, the foreign partner placeholder; never null."""
    return coalesce(document.rlike(r"\A9+\z"), lit(False))


def foreign_rank(document: Column) -> Column:
    """Return a rank that preserves a raw document's lexicographic order relative to foreign ones.

    The rank reveals only the leading nines and is even if and only if the document is foreign. A
    group's smallest document is therefore foreign if its minimum rank satisfies
    :func:`is_foreign_rank`, which lets a job deduplicate without storing raw documents.
    """
    suffix = ltrim(document, lit("9"))
    leading_nines = F.length(document) - F.length(suffix)
    return (
        when(document < "9", 1)
        .when(suffix == "", 2 * leading_nines)
        .when(suffix < "9", 2 * leading_nines + 1)
        .otherwise(_MAX_FOREIGN_RANK)
    )


def is_foreign_rank(rank: Column) -> Column:
    """Check whether a :func:`foreign_rank` belongs to a foreign document."""
    return rank % 2 == 0


def is_masked_all_nines(document: Column) -> Column:
    """Check whether a masked document shows only nines, as it does for every foreign partner."""
    return coalesce(document.rlike(r"\A\*{3}9+\*{2}\z"), lit(False))


def owner_key(document: Column) -> Column:
    """Extract the key from a 14-digit company document; null for other values and placeholders."""
    is_company = document.rlike(r"\A(?!9{14})[0-9]{14}\z")
    return when(is_company, substring(document, 1, KEY_LENGTH))


def repair_key(key: Column) -> Column:
    """Normalise a key that lacks leading zeros, has punctuation or is a full document number."""
    digits = regexp_replace(key, "[^0-9]", "")
    length = F.length(digits)
    return when(length.between(1, KEY_LENGTH), lpad(digits, KEY_LENGTH, "0")).when(
        length.between(12, 14), substring(digits, 1, KEY_LENGTH)
    )


def redact_documents(text: Column) -> Column:
    """Mask every personal document number in free text."""
    return regexp_replace(text, _PERSONAL_DOCUMENT, f"{MASK_PREFIX}$1$2{MASK_SUFFIX}")


def count_documents(text: Column) -> Column:
    """Count the document numbers that :func:`redact_documents` would mask."""
    return regexp_count(text, lit(_PERSONAL_DOCUMENT))
