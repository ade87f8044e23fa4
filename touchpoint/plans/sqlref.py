"""Reference SQL (DuckDB dialect) stating what several queries return.

The ``.sql`` files beside the plan modules hold one query each, named after
what it computes.  Files that build on the per-checkout attribution start
from the shared ``enriched_checkouts.sql`` prefix, which this module splices
in.  The statements serve as independent checks of the Spark plans in the
tests; they read the tables as views under their own names.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_USES_MARK = "-- uses:"
_LOOKBACK_MARK = "-- lookback:"
_INPUTS_MARK = "-- inputs:"
_PRELUDE_MARK = "-- prelude:"
_BODY_MARK = "-- body:"
_SHARED = ("decoded_messages", "enriched_checkouts")


def _strip_comments(text: str) -> str:
    return "\n".join(l for l in text.splitlines() if not l.startswith("--")).strip()


def reference_sql(name: str) -> str:
    """The reference statement for ``name``, with shared CTE prefixes expanded.

    ``-- uses: <prefix>`` lines name shared files of CTEs (``decoded_messages``,
    ``enriched_checkouts``) placed, in that order, ahead of the body, which may
    use their CTEs.  ``-- lookback: <interval>`` sets the attribution
    lookback (one hour otherwise); ``-- inputs: <checkouts> <clicks>`` names
    the relations the attribution prefix reads; ``-- prelude:`` ...
    ``-- body:`` holds CTEs placed before the prefixes (ending with a comma),
    typically defining those inputs.
    """
    text = (_HERE / f"{name}.sql").read_text()
    uses = [l[len(_USES_MARK):].strip() for l in text.splitlines() if l.startswith(_USES_MARK)]
    if not uses:
        return text
    lookback, inputs = "1 HOUR", ("checkouts", "ad_clicks")
    prelude, body, section = [], [], "body"
    for line in text.splitlines():
        if line.startswith(_LOOKBACK_MARK):
            lookback = line[len(_LOOKBACK_MARK):].strip()
        elif line.startswith(_INPUTS_MARK):
            inputs = tuple(line[len(_INPUTS_MARK):].split())
        elif line.startswith(_PRELUDE_MARK):
            section = "prelude"
        elif line.startswith(_BODY_MARK):
            section = "body"
        elif not line.startswith("--"):
            (prelude if section == "prelude" else body).append(line)
    parts = []
    for shared in _SHARED:
        if shared in uses:
            raw = (_HERE / f"{shared}.sql").read_text()
            if shared == "enriched_checkouts":
                raw = raw.format(lookback=lookback, checkouts=inputs[0], clicks=inputs[1])
            parts.append(_strip_comments(raw))
    head = "WITH " + ("\n".join(prelude).strip() + "\n" if prelude else "") + ",\n".join(parts)
    body_text = "\n".join(body).strip()
    if body_text[:4].upper() == "WITH":
        return head + ",\n" + body_text[4:].lstrip()
    return head + "\n" + body_text


def reference_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem not in _SHARED)
