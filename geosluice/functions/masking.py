"""Deterministic masking of personally identifiable information (PII).

A replacement depends only on the input value and the seed, so masked columns can still be joined
and counted across rows, files and runs. All replacement values are synthetic.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from geosluice.functions.sql import let, literal


@dataclass(frozen=True)
class _Locale:
    given_names: str
    family_names: str
    streets: str
    street_format: str
    phone_format: str
    phone_numbers: int


# Common personal and street names, and the phone ranges each country reserves for fictional use.
LOCALES = {
    "de_DE": _Locale(
        "Anna Ben Clara David Emma Felix Greta Hannes Ida Jonas Katrin Lukas Mia Noah Paula Sören",
        "Bauer Becker Fischer Hoffmann Klein Koch Krüger Meyer Müller Richter Schäfer Schmidt "
        "Schneider Schulz Wagner Weber",
        "Bahnhof Berg Birken Dorf Garten Kirch Linden Mühlen Schiller Schul Wald Wiesen",
        "%sstraße",
        "+49 30 23125%03d",
        1000,
    ),
    "en_GB": _Locale(
        "Amelia Archie Charlie Evie Freya George Harry Imogen Isla Jack Lily Oliver Oscar Poppy "
        "Rhys Sophie",
        "Brown Clarke Davies Evans Green Hall Hughes Jones Patel Roberts Smith Taylor Thomas "
        "Walker Wilson Wright",
        "Albert Chapel Church Grange Green Kings Manor Mill Park Queens Station Victoria",
        "%s Road",
        "+44 20 7946 0%03d",
        1000,
    ),
    "en_US": _Locale(
        "Ava Carlos Daniel Elijah Emily Grace Harper James Jordan Liam Madison Maria Michael "
        "Olivia Taylor Zoe",
        "Anderson Davis Garcia Harris Jackson Johnson Lee Lopez Martin Miller Moore Nguyen "
        "Rodriguez Thompson White Williams",
        "Cedar Elm Hill Lake Lincoln Main Maple Oak Pine Sunset Walnut Washington",
        "%s Street",
        "+1 202 555 01%02d",
        100,
    ),
    "fr_FR": _Locale(
        "Alice Arthur Camille Chloé Élise Gabriel Hugo Inès Jules Léa Louis Manon Nathan "
        "Raphaël Sarah Théo",
        "Bernard Bonnet Dubois Durand Fournier Girard Lambert Laurent Lefèvre Leroy Martin "
        "Moreau Petit Richard Roux Simon",
        "Acacias Cerisiers Champs Écoles Fleurs Jardins Lilas Peupliers Prés Roses Tilleuls Vignes",
        "rue des %s",
        "+33 1 99 00 %04d",
        10_000,
    ),
}
FAKE_VALUE_KINDS = ("name", "street", "phone")


def _draw(text: str, seed: int, salt: str, num_buckets: int) -> str:
    """Hash text uniformly into ``[0, num_buckets)``; different salts give independent results."""
    return f"int(pmod(xxhash64({literal(f'{seed} {salt}')}, {text}), {num_buckets}))"


def _choose_by_hash(text: str, seed: int, salt: str, choices: Sequence[str]) -> str:
    return f"{literal(list(choices))}[{_draw(text, seed, salt, len(choices))}]"


def mask_from_pool(text: str, pool: Sequence[str], seed: int) -> str:
    """Replace text with a pool value chosen by hash, preserving nulls."""
    return let(
        "clear",
        text,
        f"if(clear IS NULL, NULL, {_choose_by_hash('clear', seed, 'pool', pool)})",
    )


def generate_fake_value(text: str, kind: str, locales: Sequence[str], seed: int) -> str:
    """Generate a realistic ``name``, ``street`` or ``phone`` in one of the locales, preserving nulls."""

    def choose_word(salt: str, words: str) -> str:
        return _choose_by_hash("clear", seed, salt, words.split())

    def generate_for_locale(locale: _Locale) -> str:
        if kind == "name":
            return f"{choose_word('given', locale.given_names)} || ' ' || {choose_word('family', locale.family_names)}"
        if kind == "street":
            return f"format_string('{locale.street_format}', {choose_word('street', locale.streets)})"
        number = _draw("clear", seed, "phone", locale.phone_numbers)
        return f"format_string('{locale.phone_format}', {number})"

    cases = " ".join(
        f"WHEN {i} THEN {generate_for_locale(LOCALES[name])}"
        for i, name in enumerate(locales)
    )
    fake_value = f"CASE {_draw('clear', seed, 'locale', len(locales))} {cases} END"
    return let("clear", text, f"if(clear IS NULL, NULL, {fake_value})")
