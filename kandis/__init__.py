"""kandis: manufacturing analytics for a confectionery plant, written as Spark jobs.

The package turns the plant's operational tables (catalogue, lines, sales, sensor
readings, stock, orders, documents, agent activity and workflow events) into the
datasets its dashboard, planners and quality team use.  Every operator is a plain
function from DataFrames to a DataFrame, so Catalyst plans the whole job and the
work spreads over the cluster; streaming jobs keep the same results up to date.

Layout:
    functions/  column helpers (phrase matching, exact rounding, ordering, ids)
    sources/    table schemas and typed scans
    operators/  the analytics, one module per business area
    plans/      jobs with the plant's standard parameters, reading a tables folder
    streaming/  Structured Streaming jobs over readings and event logs
"""

__version__ = "0.2.0"

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
