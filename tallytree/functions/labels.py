"""Labels of the sales hierarchy: `total`, `class_C` and `class_C-item_I`."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, get, lit, substring_index, when

from tallytree.functions.numbers import as_column

# Tier names indexed by depth, and the literal parts of a label.
TIERS = ("total", "class", "item")
TOTAL = "total"
CLASS_PREFIX = "class_"
ITEM_INFIX = "-item_"

_VALID_LABEL_PATTERN = rf"\A(?:{TOTAL}|{CLASS_PREFIX}[0-9]+(?:{ITEM_INFIX}[0-9]+)?)\z"


def series_label(class_id: Column | str, item_id: Column | str) -> Column:
    """Build a series label. A null item gives the class label; a null class gives `total`."""
    class_label = concat(lit(CLASS_PREFIX), as_column(class_id).cast("string"))
    item_label = concat(class_label, lit(ITEM_INFIX), as_column(item_id).cast("string"))
    return coalesce(item_label, class_label, lit(TOTAL))


def is_valid_label(label: Column | str) -> Column:
    """Check whether an input label matches one of the three formats, with ASCII-digit ids."""
    return as_column(label).rlike(_VALID_LABEL_PATTERN)


def label_depth(label: Column | str) -> Column:
    """Return the hierarchy depth: 0 for the total, 1 for a class and 2 for an item."""
    label = as_column(label)
    return when(label == TOTAL, 0).when(label.contains(ITEM_INFIX), 2).otherwise(1)


def parent_label(label: Column | str) -> Column:
    """Return the full parent label, so items of `class_10` never match `class_1`."""
    label = as_column(label)
    class_label = substring_index(label, ITEM_INFIX, 1)
    return when(label.contains(ITEM_INFIX), class_label).when(label != TOTAL, TOTAL)


def hierarchy_columns(label: Column | str = "level") -> dict[str, Column]:
    """Derive the `depth` and `parent` columns from a label."""
    return {"depth": label_depth(label), "parent": parent_label(label)}


def tier_name(depth: Column | str = "depth", tiers: tuple[str, ...] = TIERS) -> Column:
    """Return the tier name for a hierarchy depth."""
    return get(lit(list(tiers)), as_column(depth))
