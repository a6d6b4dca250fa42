"""Text Column builders: null markers, file-name parts and archive keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pedalflow.functions.timestamps import strip_edges

# Cell values the trip feeds use for "no value", compared after stripping and
# lower-casing.  The first is a backslash followed by the letter n.
NULL_MARKERS = ["\\n", "null", "n/a", "na"]


def blank_null_markers(value: Column, markers: list[str] | None = None) -> Column:
    """NULL for an empty cell or a null marker; any other value unchanged,
    surrounding spaces included."""
    marks = NULL_MARKERS if markers is None else markers
    stripped = F.lower(strip_edges(value))
    return F.when((value != "") & ~stripped.isin(marks), value)


def empty_to_null(value: Column) -> Column:
    return F.nullif(value, F.lit(""))


def base_name(path: Column) -> Column:
    """The part of a path after its last ``/``."""
    return F.substring_index(path, "/", -1)


def first_six_digits(text: Column) -> Column:
    """The first run of six consecutive digits, or NULL if there is none."""
    return F.nullif(F.regexp_extract(text, r"(\d{6})", 1), F.lit(""))


def file_month(source_file: Column) -> Column:
    """``YYYYMM`` of a trip's source file: the first six-digit run in the part of
    ``source_file`` after its last ``/``; NULL if there is none."""
    return first_six_digits(base_name(source_file))


def archive_key(object_name: Column) -> Column:
    """Output key of an archive: the name without a final ``.zip`` and then
    without a final ``.csv``, both case-insensitive, so ``x.csv.zip`` and
    ``x.zip`` share the key ``x``."""
    no_zip = F.regexp_replace(object_name, r"(?i)\.zip$", "")
    return F.regexp_replace(no_zip, r"(?i)\.csv$", "")


def system_of_archive(object_name: Column) -> Column:
    """``JC`` when the archive's base name starts ``JC-`` in any case, else ``NYC``."""
    return F.when(F.upper(base_name(object_name)).startswith("JC-"), F.lit("JC")).otherwise(F.lit("NYC"))
