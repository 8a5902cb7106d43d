"""Helpers for reading shuffle metrics from executed query plans."""

from pyspark.sql import DataFrame


def sum_shuffle_metric(
    df: DataFrame, column: str, metric: str = "shuffleRecordsWritten"
) -> int:
    """Execute the DataFrame and sum a metric over the shuffle exchanges that include the column."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    total = 0
    while stack:
        node = stack.pop()
        if node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        if node.nodeName() == "Exchange" and column in list(node.schema().fieldNames()):
            total += node.metrics().apply(metric).value()
        stack += [node.children().apply(i) for i in range(node.children().size())]
    return total
