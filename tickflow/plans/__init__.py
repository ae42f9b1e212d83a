"""End-to-end queries over an exported dataset.

Each plan takes `(spark, data_dir)` and returns a DataFrame. It wires tables to operators and jobs
and has no logic of its own. Plans that write use a workspace scoped to the Spark application and
return the data read back from it; the commands run the same jobs against persistent tables. Each
`*_sql` module holds the DuckDB reference queries that the tests compare the matching plans against.
"""

import inspect

from tickflow.plans import feed, health, ingest, lake, market, prices, runs, serving

# Registry of all plans, keyed by function name.
PLANS = {
    name: plan
    for module in (
        feed,
        ingest,
        runs,
        serving,
        lake,
        prices,
        market,
        health,
    )
    for name, plan in inspect.getmembers(module, inspect.isfunction)
    if plan.__module__ == module.__name__ and not name.startswith("_")
}
