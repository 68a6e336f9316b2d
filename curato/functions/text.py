"""Text column expressions shared by every cleaning and profiling job.

All of them are native Spark expressions: they stay in the JVM and fuse into
the surrounding projection, so a cleaning step costs no extra pass.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts the raw exports use for "no value" (an empty cell is also null).
NULL_TOKENS = ["NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A"]

# Leading or trailing Unicode whitespace: spaces, tabs, no-break spaces.
EDGE_WHITESPACE = r"(?U)^\s+|\s+$"
# One non-letter, and one non-letter followed by the space put after it.
NON_LETTER = r"(\P{L})"
NON_LETTER_AND_SPACE = r"(\P{L}) "
# A letter right after a character that is neither a letter nor a space.
LETTER_AFTER_OTHER = r"[^\p{L} ]\p{L}"
# C0 controls except tab, LF and CR, plus DEL and the C1 controls.
CONTROL_CHARS = r"[\x00-\x08\x0B\x0C\x0E-\x1F\x7F-\x9F]"
# Exam type acronyms that stay upper case.
EXAM_ACRONYMS = ["TAC", "PCR", "ECG"]


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_tokens(c: Column | str) -> Column:
    """The source's null rule: an empty cell or a null token becomes null."""
    c = col_of(c)
    return F.when((c == "") | c.isin(NULL_TOKENS), F.lit(None).cast("string")).otherwise(c)


def strip(c: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; null stays null."""
    return F.regexp_replace(col_of(c), EDGE_WHITESPACE, "")


def title_case(c: Column | str) -> Column:
    """In each run of letters the first is upper and the rest lower.

    Unlike plain ``initcap`` this also capitalises after apostrophes, digits
    and hyphens ("villa d'arco" gives "Villa D'Arco"). ``initcap`` starts a
    word only after a space, so it already gives the right answer unless some
    letter follows a non-letter other than a space; only such values take the
    longer form: a space is put after every non-letter, the value is
    ``initcap``-ed and exactly those spaces are taken out again (each
    non-letter is followed by its own inserted space, so the pairs are
    unambiguous). Everything stays in generated code.
    """
    c = col_of(c)
    spaced = F.regexp_replace(c, NON_LETTER, "$1 ")
    split_runs = F.regexp_replace(F.initcap(spaced), NON_LETTER_AND_SPACE, "$1")
    return F.when(c.rlike(LETTER_AFTER_OTHER), split_runs).otherwise(F.initcap(c))


def normalize_category(c: Column | str) -> Column:
    """Strip, then title-case: the rule of every categorical cleaning step."""
    return title_case(strip(c))


def normalize_keep_acronyms(c: Column | str, acronyms: list[str] = EXAM_ACRONYMS) -> Column:
    """As normalize_category, but a whole value equal to an acronym (any case) is upper-cased."""
    s = strip(c)
    return F.when(F.upper(s).isin(acronyms), F.upper(s)).otherwise(title_case(s))


def scrub_controls(c: Column | str) -> Column:
    """Delete control characters other than tab, LF and CR."""
    return F.regexp_replace(col_of(c), CONTROL_CHARS, "")


def is_blank(c: Column | str) -> Column:
    """Non-null text that is empty once edge whitespace is stripped."""
    c = col_of(c)
    return c.isNotNull() & (strip(c) == "")
