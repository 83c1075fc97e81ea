"""Connected components, with intermediate links fixed in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from larder.llm.lineage import fixed
from larder.operators import components


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for each node of ``links`` (columns ``a, b``): the smallest node it is connected to."""
    return components.connected_components(links, fixed)
