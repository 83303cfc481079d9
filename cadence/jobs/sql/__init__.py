"""Plain-SQL statements of what some jobs return, used to cross-check them.

Each ``<job>.sql`` file beside this module states, in portable SQL over the
input tables (registered as views under their table names), the result of the
job of the same name. A file may begin with one of two directives:

* ``-- with: warehouse_models``: the file runs after the common table
  expressions of ``warehouse_models.sql`` (staged, dedup, enriched, ...);
* ``-- with-file: <job>``: the file runs with that job's statement available
  as the table ``results``.

Tests run the statements in an embedded engine and compare them with the jobs.
"""

from __future__ import annotations

from importlib import resources

PRELUDE = "warehouse_models"


def _raw() -> dict[str, str]:
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return out


def _compose(name: str, texts: dict[str, str]) -> str:
    text = texts[name]
    lines = text.splitlines()
    uses_prelude = lines[0].strip() == f"-- with: {PRELUDE}"
    sources = [ln.split(":", 1)[1].strip() for ln in lines if ln.startswith("-- with-file:")]
    ctes = [texts[PRELUDE]] if uses_prelude else []
    ctes += [f"results AS (\n{_compose(source, texts)}\n)" for source in sources]
    if not ctes:
        return text
    body = "\n".join(ln for ln in lines if not ln.startswith("-- with"))
    return "WITH " + ",\n".join(ctes) + "\n" + body


def reference_sql() -> dict[str, str]:
    """Job name -> complete SQL text, for every statement shipped with the package."""
    texts = _raw()
    return {name: _compose(name, texts) for name in sorted(texts) if name != PRELUDE}
