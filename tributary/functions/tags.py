"""Video tag lists: ``"a"|"b"`` text to normalized tags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The tag list of a video without tags.
NO_TAGS = "[none]"


def tag_array(tags: Column | str) -> Column:
    """The tags of a tag list: split on ``|``, stripped of surrounding white space and
    double quotes, lower-cased; empty tags and ``[none]`` left out."""
    col = F.col(tags) if isinstance(tags, str) else tags
    cleaned = F.transform(
        F.split(col, r"\|"),
        lambda t: F.lower(F.regexp_replace(t, r'^[\s"]+|[\s"]+$', "")),
    )
    return F.filter(cleaned, lambda t: (t != "") & (t != NO_TAGS))
