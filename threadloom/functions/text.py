"""String expressions for authors, post references and text edge lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Author value that marks a removed account; compared exactly, case-sensitive.
DELETED_AUTHOR = "[deleted]"
# Prefix of a post reference in link_id and parent_id.
POST_REF = "t3_"
# Prefix of a comment reference in parent_id.
COMMENT_REF = "t1_"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def kept_author(author: Column | str) -> Column:
    """True for authors the cleaning keeps: not NULL and not exactly '[deleted]'."""
    a = _c(author)
    return a.isNotNull() & (a != F.lit(DELETED_AUTHOR))


def post_id_of_link(link_id: Column | str) -> Column:
    """The post id a comment belongs to: link_id with every 't3_' removed."""
    return F.replace(_c(link_id), F.lit(POST_REF), F.lit(""))


def edge_line(src: Column | str, dst: Column | str) -> Column:
    """One text edge line: commenter, one space, poster."""
    return F.concat_ws(" ", _c(src), _c(dst))


def edge_line_token(value: Column | str, index: int) -> Column:
    """The index-th piece of an edge line split at runs of white space (NULL if absent)."""
    return F.get(F.split(_c(value), r"\s+"), index)
