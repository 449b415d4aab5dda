"""Column expressions for ``file_path``, the relative path of a file in a landing area.

Initial exports land as ``revlogs/<user_id>.revlog``. Subsequent full exports for the same users
land anywhere under ``updates/``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

EXPORT_SUFFIX = ".revlog"
INITIAL_LOAD_FOLDER = "revlogs"
UPDATES_FOLDER = "updates"

# Eighteen digits always fit in a 64-bit integer.
MAX_ID_DIGITS = 18
_EXPORT_NAME_PATTERN = rf"\A([0-9]{{1,{MAX_ID_DIGITS}}})\.revlog\z"


def file_name() -> Column:
    """Return the part of the path after the last slash."""
    return F.substring_index("file_path", "/", -1)


def parent_folder() -> Column:
    """Return the parent folder with its trailing slash, or an empty string for a top-level file."""
    return F.left(F.col("file_path"), F.length("file_path") - F.length(file_name()))


def has_export_suffix() -> Column:
    """Return whether the path has the export file extension (case-sensitive)."""
    return F.col("file_path").endswith(EXPORT_SUFFIX)


def user_id_from_path() -> Column:
    """Extract the user id from the file name, or null if it does not match the export pattern."""
    return F.regexp_extract(file_name(), _EXPORT_NAME_PATTERN, 1).try_cast("long")


def is_first_delivery() -> Column:
    """Return whether the file is directly in the initial load folder."""
    return parent_folder() == f"{INITIAL_LOAD_FOLDER}/"


def is_update() -> Column:
    """Return whether the file is under the updates folder, at any depth."""
    return F.col("file_path").startswith(f"{UPDATES_FOLDER}/")


def is_delivery() -> Column:
    """Return whether the file is in a valid location for an initial export or an update."""
    return is_first_delivery() | is_update()
