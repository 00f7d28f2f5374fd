"""DuckDB SQL stating what the hotel stages and reports return.

These are independent statements of the results, used by the tests to check
the Spark jobs over the same tables. ``hotel_stages.sql`` defines the bronze,
silver and gold rows as common table expressions; each other file is one
query over them. :func:`reference_sql` joins the two.
"""

from __future__ import annotations

from importlib import resources

STAGES = "hotel_stages"


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql") and p.name[:-4] != STAGES)


PRELUDE_MARK = "-- stages --"


def reference_sql(name: str) -> str:
    """The full DuckDB statement for query ``name``.

    A file holding a ``-- stages --`` line has its part above the line (common
    table expressions, e.g. a replacement ``landed_payloads``) placed before
    the stage expressions and its part below it after them.
    """
    text = _read(name)
    if PRELUDE_MARK in text:
        pre, post = text.split(PRELUDE_MARK, 1)
        pre = pre.strip()
        pre = pre[4:].strip() if pre.upper().startswith("WITH") else pre
        stages = _read(STAGES).strip().rstrip(";").rstrip(",")
        stages = stages[stages.index("WITH ") + 5:].strip()
        return f"WITH {pre.rstrip(',')},\n{stages}\n{post.strip().rstrip(';')}"
    body = text.strip().rstrip(";")
    if body.lstrip().upper().startswith("SELECT") or body.lstrip().upper().startswith("WITH"):
        stages = _read(STAGES).strip().rstrip(";").rstrip(",")
        if body.lstrip().upper().startswith("WITH"):
            body = body.lstrip()[4:]
            return f"{stages},\n{body}"
        return f"{stages}\n{body}"
    return body
