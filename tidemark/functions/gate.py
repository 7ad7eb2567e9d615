"""The answer gate: which enrichment answers are written to the table.

An answer is a list of content blocks (tool blocks carry NULL text) plus an optional
error message. Its text is the first block with non-NULL text. The first rule that
holds decides the outcome:

1. ``error``     the call failed (error set) or the text contains the error marker;
2. ``empty``     the text is NULL or the empty string;
3. ``no_update`` the text contains the no-update marker;
4. ``updated``   otherwise - the text replaces the stored news.

Markers are case-sensitive substrings and text is never trimmed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Gate markers: substrings an answer's text is checked for, case-sensitive.
ERROR_MARKER = "Error:"
NO_UPDATE_MARKER = "No new updates found"

# Outcomes in preference order when one key has several answers tied on time.
OUTCOMES = ["updated", "no_update", "empty", "error"]


def first_text(content: Column | str) -> Column:
    """Text of the first block whose text is not NULL; NULL for a NULL or empty list."""
    content = F.col(content) if isinstance(content, str) else content
    return F.get(F.filter(content, lambda b: b["text"].isNotNull()), 0)["text"]


def outcome(error: Column | str, text: Column | str,
            error_marker: str = ERROR_MARKER, no_update_marker: str = NO_UPDATE_MARKER,
            stored: Column | None = None) -> Column:
    """Gate outcome of one answer.

    With ``stored`` (the current news of the key) an answer equal to it is ``no_update``;
    by default a repeated answer is still ``updated`` and moves the timestamp.
    """
    error = F.col(error) if isinstance(error, str) else error
    text = F.col(text) if isinstance(text, str) else text
    rule = (
        F.when(error.isNotNull() | F.coalesce(text.contains(error_marker), F.lit(False)), "error")
        .when(text.isNull() | (text == ""), "empty")
        .when(text.contains(no_update_marker), "no_update")
    )
    if stored is not None:
        rule = rule.when(text == stored, "no_update")
    return rule.otherwise("updated")


def outcome_rank(outcome_col: Column | str) -> Column:
    """0 for updated, 1 no_update, 2 empty, 3 error: the tie-break order between answers."""
    c = F.col(outcome_col) if isinstance(outcome_col, str) else outcome_col
    expr = F.when(c == OUTCOMES[0], 0)
    for i, name in enumerate(OUTCOMES[1:], start=1):
        expr = expr.when(c == name, i)
    return expr.otherwise(len(OUTCOMES))
