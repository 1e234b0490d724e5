"""Safe quoting and local variables for Spark SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable


def literal(value: object) -> str:
    """Convert a Python scalar, list or dict to a SQL literal."""
    match value:
        case None:
            return "NULL"
        case bool() | int():
            return str(value).upper()
        case float():
            return f"double('{value!r}')"
        case str():
            # Escape the dollar sign to prevent Spark's ${...} variable substitution.
            escaped = (
                value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
            )
            return f"'{escaped}'"
        case list() | tuple():
            return f"array({', '.join(map(literal, value))})"
        case dict():
            fields = (
                f"{literal(name)}, {literal(item)}" for name, item in value.items()
            )
            return f"named_struct({', '.join(fields)})"
    raise TypeError(f"{type(value).__name__} has no SQL literal")


def identifier(name: str) -> str:
    """Quote a column name so that dots, colons and spaces are treated literally."""
    if "${" in name:
        raise ValueError(f"Spark would take the name {name!r} for a variable")
    return "`" + name.replace("`", "``") + "`"


def is_one_of(value: str, choices: Iterable[object]) -> str:
    """Build a ``value IN (choices)`` predicate, or ``FALSE`` if ``choices`` is empty."""
    in_list = ", ".join(map(literal, choices))
    return f"({value} IN ({in_list}))" if in_list else "FALSE"


def let(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` within ``body``.

    Spark does not eliminate common subexpressions across branches or inside lambdas, so
    an expensive expression repeated there would be evaluated multiple times.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def repeat_while(
    name: str, initial: str, condition: str, step: str, most_steps: str
) -> str:
    """Update ``name`` to ``step`` while ``condition`` holds; any further steps must be no-ops.

    Spark cannot exit a loop early and copies the accumulator on every iteration. Steps therefore
    run in batches of doubling size, so a large ``most_steps`` adds only logarithmic overhead.
    """
    batch = f"aggregate(array_repeat(0, shiftleft(1, doubling)), {name}, ({name}, _) -> {step})"
    exponents = f"sequence(0, int(log2(greatest({most_steps}, 1))))"
    return f"aggregate({exponents}, {initial}, ({name}, doubling) -> if({condition}, {batch}, {name}))"
