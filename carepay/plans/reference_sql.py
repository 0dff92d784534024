"""Reference SQL: what each named job returns, stated independently in SQL.

The statements are written for DuckDB over the raw tables registered as
views under their own names (``charge_feed``, ``payment_feed``,
``charge_files``). They share nothing with the Spark code under test:
parsing, quarantine and the latest-row rule are restated in SQL in
``sql/parsed_*.sql`` and ``sql/current_*.sql``, and each job's own file
queries the relations those define. Jobs whose result SQL cannot state
exactly (approximate counts, JSON text, previews) have no statement.
"""

from __future__ import annotations

from importlib import resources

# Relations every statement may use, in dependency order: name and file.
_RELATIONS = [
    ("parsed_charge_messages", "parsed_charge_messages"),
    ("charges", "current_charges"),
    ("parsed_charge_messages_legacy", "parsed_charge_messages_legacy"),
    ("charges_legacy", "current_charges_legacy"),
    ("parsed_charge_lines", "parsed_charge_lines"),
    ("charges_batch", "current_charges_batch"),
    ("parsed_payment_messages", "parsed_payment_messages"),
    ("payments", "current_payments"),
]
_BASE_FILES = {f for _, f in _RELATIONS}


def _read(name: str) -> str:
    return resources.files("carepay.plans").joinpath("sql", name + ".sql").read_text()


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))


def statement(name: str) -> str:
    """The full statement for job ``name``, with the shared relations it
    references defined as common table expressions."""
    body = _strip_comments(_read(name)).strip()
    used = []
    text = body
    for rel, file in reversed(_RELATIONS):
        if rel in text:
            used.append((rel, file))
            text += "\n" + _read(file)
    ctes = [
        "{} AS (\n{}\n)".format(rel, _strip_comments(_read(file)).strip())
        for rel, file in _RELATIONS
        if (rel, file) in used
    ]
    if not ctes:
        return body
    if body[:4].upper() == "WITH":
        # The statement's own common table expressions follow the shared ones.
        return "WITH " + ",\n".join(ctes) + ",\n" + body[4:].lstrip()
    return "WITH " + ",\n".join(ctes) + "\n" + body


def names() -> list[str]:
    """Jobs that have a reference statement."""
    files = resources.files("carepay.plans").joinpath("sql").iterdir()
    found = sorted(f.name[:-4] for f in files if f.name.endswith(".sql"))
    return [n for n in found if n not in _BASE_FILES]


def all_statements() -> dict[str, str]:
    return {n: statement(n) for n in names()}
