"""Name -> query function, for tests (mirrors the names users run)."""

from shoplens.plans import activity, alerting, changes, dashboard, documents, feeds, revenue, streams

QUERIES = {
    name: fn
    for module in (activity, alerting, changes, dashboard, documents, feeds, revenue, streams)
    for name, fn in vars(module).items()
    if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__
}
