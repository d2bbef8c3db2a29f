"""Display labels of the compliance and workforce reports.

The label texts and URL prefixes are the reports' published vocabulary; they are
parameters with these defaults so a deployment can point the links elsewhere.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels for the impact-assessment need: true, false and not assessed (NULL).
DPIA_NEED_LABELS = ("Yes", "No", "Not assessed")
# Labels for the impact-assessment reference: needed but missing, not relevant, need unknown.
DPIA_REFERENCE_LABELS = (
    "(DPIA needed, reference missing)",
    "(DPIA not relevant)",
    "(DPIA need unknown)",
)
# Requirement status for (met, documented) = (true, true), (false, true), (false, false).
REQUIREMENT_STATUS_LABELS = ("Met and documented", "Not met, documented", "Not met, not documented")
# Shown for a document whose team list matches no team of the directory.
NO_TEAM_LABEL = "No team"
# Link prefixes of the published reports.
DOC_URL_PREFIX = "https://example.org/documents/"
CATALOG_URL_PREFIX = "https://example.org/purposes/"
COMPLIANCE_URL_PREFIX = "https://example.org/documents?activity="


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def prefixed(prefix: str, value) -> Column:
    """``prefix || value`` with SQL concatenation: a NULL part gives NULL."""
    return F.concat(F.lit(prefix), _col(value).cast("string"))


def doc_no(number="number") -> Column:
    """Document number as shown, ``E`` followed by the number."""
    return prefixed("E", number)


def activity_no(number="number") -> Column:
    """Processing activity number as shown, ``B`` followed by the number."""
    return prefixed("B", number)


def criterion_label(requirement_no="requirement_no", criterion_id="criterion_id") -> Column:
    """``K<requirement> - <criterion>``."""
    return F.concat(
        F.lit("K"), _col(requirement_no).cast("string"), F.lit(" - "), _col(criterion_id).cast("string")
    )


def requirement_status(met="met", documented="documented", labels=REQUIREMENT_STATUS_LABELS) -> Column:
    """Three labelled combinations; met but not documented, and any NULL, stay NULL."""
    met, documented = _col(met), _col(documented)
    return (
        F.when(met & documented, F.lit(labels[0]))
        .when(~met & documented, F.lit(labels[1]))
        .when(~met & ~documented, F.lit(labels[2]))
    )


def dpia_need_label(need="dpia_needed", labels=DPIA_NEED_LABELS) -> Column:
    need = _col(need)
    return F.when(need, F.lit(labels[0])).when(~need, F.lit(labels[1])).otherwise(F.lit(labels[2]))


def dpia_reference_label(need="dpia_needed", reference="dpia_ref", labels=DPIA_REFERENCE_LABELS) -> Column:
    need = _col(need)
    return (
        F.when(need, F.coalesce(_col(reference), F.lit(labels[0])))
        .when(~need, F.lit(labels[1]))
        .otherwise(F.lit(labels[2]))
    )


def coalesce_default(value, label: str = NO_TEAM_LABEL) -> Column:
    return F.coalesce(_col(value), F.lit(label))


def doc_url(doc_id="doc_id", prefix: str = DOC_URL_PREFIX) -> Column:
    return prefixed(prefix, doc_id)


def catalog_url(purpose_code="purpose_code", activity_id="activity_id", prefix: str = CATALOG_URL_PREFIX) -> Column:
    return F.concat(F.lit(prefix), _col(purpose_code), F.lit("/"), _col(activity_id))


def compliance_url(activity_id="activity_id", prefix: str = COMPLIANCE_URL_PREFIX) -> Column:
    return prefixed(prefix, activity_id)


def sorted_distinct_text(values: Column, sep: str = ", ") -> Column:
    """Join a set of texts sorted by code point; NULL when the set is empty.

    ``values`` is an array, typically ``collect_set`` of a column (which drops NULLs).
    """
    return F.when(F.size(values) > 0, F.array_join(F.array_sort(values), sep))
