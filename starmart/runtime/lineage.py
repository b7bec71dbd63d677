"""DataFrame lineage, read from the query plan without listing files or running a job."""

import re

from pyspark.sql import DataFrame

_ROW_GENERATING_OPERATOR = re.compile(
    r"^[ :+-]*(Generate|Expand|Join Cross|\w*(Arrow|Pandas))\b", re.M
)


def _get_file_indexes(df: DataFrame) -> list:
    """Return the file index of each source in the plan, with None for non-file sources."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    nodes = (leaves.apply(i) for i in range(leaves.size()))
    relations = (
        node.relation() if node.nodeName() == "LogicalRelation" else node
        for node in nodes
    )
    return [
        (
            relation.location()
            if relation.getClass().getSimpleName() == "HadoopFsRelation"
            else None
        )
        for relation in relations
    ]


def input_paths(df: DataFrame) -> list[str]:
    """Return the URIs of the root paths (files or directories) that a DataFrame reads."""
    root_paths = (
        file_index.rootPaths()
        for file_index in _get_file_indexes(df)
        if file_index is not None
    )
    return [
        paths.apply(i).toUri().toString()
        for paths in root_paths
        for i in range(paths.size())
    ]


def input_size_bytes(df: DataFrame) -> int | None:
    """Return the total input file size, or None if the plan has non-file sources or generates rows."""
    file_indexes = _get_file_indexes(df)
    if any(file_index is None for file_index in file_indexes):
        return None
    if _ROW_GENERATING_OPERATOR.search(
        df._jdf.queryExecution().analyzed().treeString()
    ):
        return None
    return sum(file_index.sizeInBytes() for file_index in file_indexes)
