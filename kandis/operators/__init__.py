"""The analytics, one module per business area.

Every operator is a function of DataFrames and explicit parameters that returns a
DataFrame; none reads files, writes output or collects rows to the driver.

    sales       lookups, monthly and seasonal totals, rankings, growth, channel mix
    dashboard   headline figures, sales trend, line quality, stock levels, order board
    quality     newest readings, summaries, anomalies, trends, escalation, quantiles
    search      phrase search over quality documents with a word fallback
    supply      inventory, reorder alerts, orders, material requirements, suppliers
    erp         ERP-style extracts
    planning    commitments, conflicts, run-out dates, capacity, feasibility, utilisation
    actions     purchase orders, production runs and notifications as records
    events      activity log, agent states, classification, tool and run events, messages
    workflow    workflow step states, run summaries and approvals
    checks      row counts, constraint violations, schema defaults
    reports     JSON reports per key
    learn       reading-status classifier and demand forecast
"""
