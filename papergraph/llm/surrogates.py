"""Personal data replaced by surrogates of the same type and form.

Each detected entity becomes another that looks alike: a phone number keeps
its punctuation and country code, a card number its valid check digit, a
name its gender, script and capitals, an account number its country.  The replacement is a keyed
permutation of all entities of that form.  So the same entity gets the same
surrogate in every text, whatever its punctuation or capitals, two entities
never share one, and no entity is its own surrogate, without any table that
would have to be kept or shuffled.  By chance a surrogate may be the real
data of someone else in the same text; this is checked, and the text's
entities are then all permuted once more.

A person is found by a common given name or surname, a title or initials.
Given names and surnames have surrogates of their own, so a text that goes on
with one of them alone still speaks of the same person.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import map_rows

#: Common given names by script and gender; a capitalised word after one is a surname.  Others are found by ``SURNAMES``,
#: ``TITLES`` or an initial beside them.
GIVEN_NAMES = {
    ("latin", "female"): "Alice Anna Barbara Carmen Charlotte Claire Elena Elizabeth Emma Hannah Ingrid Isabel Jennifer "
                         "Julia Karen Laura Linda Lucia Maria Mary Olivia Patricia Sarah Sofia Susan Ursula "
                          "Abigail Agnes Aisha Alexandra Amanda Amelia Amy Ana Andrea Angela Anita Anne Ashley Beatriz "
                          "Brenda Camille Carol Caroline Catherine Chloe Christina Christine Cynthia Deborah Diana "
                          "Donna Dorothy Eleanor Ellen Emily Eva Fatima Fiona Françoise Gabriela Gloria Greta Heather "
                          "Heike Helen Helena Irene Isabella Jane Janet Jessica Joan Johanna Josephine Judith Julie "
                          "Katharina Katherine Kathleen Kimberly Lisa Louise Lucy Margaret Marie Marta Martha Megan "
                          "Melissa Mia Michelle Monika Nancy Natalie Nicole Nina Pamela Petra Pilar Priya Rachel Rebecca "
                          "Renate Rosa Ruth Sabine Samantha Sandra Sharon Silvia Sophia Sophie Stephanie Teresa Valentina "
                          "Vanessa Victoria Virginia Yolanda Zoe".split(),
    ("latin", "male"): "Andrew Antonio Carlos Charles Daniel David François George Hans Henry Jacques James Javier John "
                       "Jürgen Karl Luis Michael Miguel Paul Peter Pierre Richard Robert Thomas William "
                        "Aaron Adam Ahmed Alan Albert Alejandro Alexander Ali André Anthony Arthur Benjamin Bernd Brandon "
                        "Brian Bruce Christian Christopher Dennis Diego Donald Douglas Edward Emmanuel Eric Ethan "
                        "Felix Fernando Francisco Frank Franz Fritz Gary Gerald Gregory Harold Harry Hassan Heinrich Hugo "
                        "Ian Ibrahim Jack Jacob Jason Jean Jeffrey Jeremy Jerry Jesús Joe Johannes Jonathan Jorge José "
                        "Joseph Joshua Juan Justin Keith Kenneth Kevin Klaus Larry Lars Lawrence Liam Louis Lucas Manuel "
                        "Marco Mario Martin Matthew Max Mohamed Mohammed Muhammad Nathan Nicholas Noah Oliver Oscar Otto "
                        "Pablo Patrick Pedro Philip Philippe Rafael Ralph Raj Raymond Roger Ronald Ryan Samuel Scott Sean "
                        "Sebastian Simon Stefan Stephen Steven Timothy Tyler Victor Vincent Walter Wolfgang Zachary".split(),
    ("cyrillic", "female"): "Анна Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    ("cyrillic", "male"): "Александр Алексей Владимир Дмитрий Иван Николай Павел Сергей".split(),
    ("greek", "female"): "Αικατερίνη Βασιλική Ελένη Μαρία Σοφία".split(),
    ("greek", "male"): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος".split(),
}
#: Common surnames that are no other word; a capitalised word before one is a given name.
SURNAMES = frozenset(
    "Smith Johnson Williams Jones Davis Miller Wilson Anderson Taylor Thomas Moore Jackson Thompson Harris Robinson Lewis "
    "Clark Allen Wright Scott Adams Nelson Mitchell Roberts Campbell Phillips Evans Edwards Collins Stewart Morris Murphy "
    "Kennedy Kelly O'Brien O'Connor Sullivan García Garcia Martínez Martinez Rodríguez Rodriguez López Lopez Hernández "
    "Hernandez González Gonzalez Pérez Perez Sánchez Sanchez Ramírez Ramirez Torres Fernández Fernandez Müller Schmidt "
    "Schneider Fischer Weber Meyer Wagner Becker Schulz Hoffmann Dubois Durand Lefebvre Moreau Bernard Nguyen Patel Singh "
    "Kumar Khan Kim Chen Wang Zhang Rossi Ferrari Silva Santos Иванов Петров Сидоров Смирнов Кузнецов".split())
TITLES = frozenset("Mr Mrs Ms Miss Mister Dr Prof Professor Sir Herr Frau Señor Señora Sr Sra Monsieur Madame Mme".split())
_NO_NAMES = frozenset(
    "A After All Also An And Are As At Be Because Before But By Can Dear Did Do Does During For From Had Has Have He Her "
    "Here Hello Hi His How However I If In Into Is It Its May My No Not Now Of On Or Our She Since So Some Than That The Their "
    "Then There These They This Those Though To Today Was We Were What When Where Which While Who Why Will With Yes Yesterday "
    "Yet You Your".split())
#: Letters and digits that may stand for each other; all other characters stay.
ALPHABETS = ("0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "àáâãäåèéêëìíîïòóôõöøùúûü", "аеёиоуыэюя",
             "бвгджзйклмнпрстфхцчшщ", "αεηιουω", "βγδζθκλμνξπρστφχψ")
_LETTER = {letter: alphabet for alphabet in ALPHABETS for letter in alphabet}
_GIVEN = {name: names for names in GIVEN_NAMES.values() for name in names}

_ENTITY = re.compile(
    r"(?P<email>[\w.+-]+@[\w-]+(?:\.[\w-]+)+)"
    r"|(?<!\w)(?P<iban>[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)(?!\w)"
    r"|(?<![\w.])(?P<ip>(?:\d{1,3}\.){3}\d{1,3})(?![\w]|\.\d)"
    r"|(?<![\w+])(?P<card>\d{4}(?P<gap>[ -]?)\d{4}(?P=gap)\d{4}(?P=gap)\d{1,7})(?!\w)"
    r"|(?<![\w+])(?P<phone>\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}"
    r"|(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4})(?!\w)"
    r"|(?<!\w)(?P<ssn>\d{3}-\d{2}-\d{4})(?!\w)")
_CAPITAL = f"[{''.join(c for c in map(chr, range(0x530)) if c.isupper())}]"
_PART = rf"{_CAPITAL}(?:\.|(?:['’]{_CAPITAL})?[^\W\d_]++(?:[-'’]{_CAPITAL}[^\W\d_]++)*+)"
_PARTICLES = frozenset("van von der den de la del di da bin al".split())
_JOIN = rf"(?: (?:(?:{'|'.join(_PARTICLES)}) ){{0,3}}|(?<=\.))"
_CAPITALISED = re.compile(rf"(?<!\w){_PART}(?:{_JOIN}{_PART})*+")
_NAME_PART = re.compile(_PART)
_TITLE_BEFORE = re.compile(rf"(?<!\w)(?:{'|'.join(TITLES)})\. ?\Z")
_ROUNDS = 6
#: How often a text's entities are permuted again; a text that names every entity of a small form never comes clear.
_RETRIES = 8


class Permutation:
    """Keyed permutations without fixed points of the numbers below any size."""

    def __init__(self, key: bytes):
        self.key = key

    def __call__(self, number: int, size: int, form: str) -> int:
        """Where ``number`` goes.  It is hidden, moved on by one and shown again, so it can't stay in place."""
        if size < 2:
            return number
        hidden = self._walk(number, size, form, range(_ROUNDS))
        return self._walk((hidden + 1) % size, size, form, reversed(range(_ROUNDS)))

    def _walk(self, number: int, size: int, form: str, rounds) -> int:
        rounds, side = list(rounds), isqrt(size - 1) + 1
        while True:
            halves = list(divmod(number, side))
            for r in rounds:
                mix = blake2b(f"{form}:{size}:{r}:{halves[1 - r % 2]}".encode(), key=self.key, digest_size=16)
                step = int.from_bytes(mix.digest(), "big")
                halves[r % 2] = (halves[r % 2] + (step if rounds[0] == 0 else -step)) % side
            number = halves[0] * side + halves[1]
            if number < size:
                return number


class Surrogates:
    """Replaces the entities of a text; ``key`` is up to 64 secret bytes."""

    def __init__(self, key: bytes):
        self.permute = Permutation(key)
        self.word = lru_cache(100_000)(self._word)

    def _word(self, text: str, form: str) -> str:
        """Letters and digits exchanged within their alphabets, capitals kept; other scripts become a keyed digest."""
        lower = [c.lower() if len(c.lower()) == 1 else c for c in text]
        places = [i for i, c in enumerate(lower) if c in _LETTER]
        if not places:
            return blake2b(f"{form}:{text}".encode(), key=self.permute.key, digest_size=6).hexdigest()
        number, size = 0, 1
        for i in places:
            number = number * len(_LETTER[lower[i]]) + _LETTER[lower[i]].index(lower[i])
            size *= len(_LETTER[lower[i]])
        shape = "".join(str(ALPHABETS.index(_LETTER[c])) if c in _LETTER else c for c in lower)
        number, out = self.permute(number, size, f"{form}:{shape}"), list(text)
        for i in reversed(places):
            number, letter = divmod(number, len(_LETTER[lower[i]]))
            out[i] = _LETTER[lower[i]][letter].upper() if text[i].isupper() else _LETTER[lower[i]][letter]
        return "".join(out)

    def replace(self, kind: str, entity: str) -> str:
        """The surrogate of an entity; digits of other scripts count as 0 to 9 and keep their script."""
        zeros = [ord(c) - int(c) for c in entity if c.isdecimal() and not c.isascii()]
        if not zeros:
            return self._replace(kind, entity)
        new = self._replace(kind, re.sub(r"\d", lambda digit: str(int(digit[0])), entity))
        same_form = len(new) == len(entity)
        return "".join(
            c if not c.isdecimal() or same_form and entity[i].isascii()
            else chr(int(c) + (ord(entity[i]) - int(entity[i]) if same_form and entity[i].isdecimal() else zeros[0]))
            for i, c in enumerate(new))

    def _replace(self, kind: str, entity: str) -> str:
        if kind == "iban":
            plain = entity.replace(" ", "")
            new = self.word(plain[4:], f"{kind} {plain[:2]}")
            signs = iter(f"{plain[:2]}{98 - _remainder(f'{new}{plain[:2]}00'):02}{new}")
            return re.sub(r"\S", lambda _: next(signs), entity)
        if kind == "email":
            name, domain = entity.split("@")
            host, _, top = domain.rpartition(".")
            return f"{self.word(name, kind)}@{self.word(host, 'host')}.{top}"
        if kind == "ip":
            parts = [int(p) for p in entity.split(".")]
            if max(parts) > 255:
                return self.word(entity, kind)
            number = self.permute(int.from_bytes(bytes(parts), "big"), 1 << 32, kind)
            return ".".join(map(str, number.to_bytes(4, "big")))
        if kind == "surname":
            return self.word(entity, "name")
        if kind == "given":
            name = _plain(entity)
            if name not in _GIVEN:
                return self.word(entity, "name")
            names = _GIVEN[name]
            new = names[self.permute(names.index(name), len(names), "name")]
            return new.upper() if entity.isupper() else new
        digits = re.sub(r"\D", "", entity)
        kept = max(0, len(digits) - 10) if kind == "phone" else 0
        if kind == "card":
            new = self.word(digits[:-1], kind)
            new += str((int(digits[-1]) - _check_digit(digits[:-1]) + _check_digit(new)) % 10)
        else:
            new = digits[:kept] + self.word(digits[kept:], kind)
        new_digits = iter(new)
        return re.sub(r"\d", lambda _: next(new_digits), entity)


def _check_digit(digits: str) -> int:
    """The Luhn check digit that follows ``digits``."""
    doubled = (sum(divmod(int(d) * 2, 10)) if i % 2 == 0 else int(d) for i, d in enumerate(reversed(digits)))
    return -sum(doubled) % 10


def _valid_account(account: str) -> bool:
    return _remainder(account[4:] + account[:4]) == 1


def _remainder(account: str) -> int:
    """An account number's remainder by 97, letters counting from 10; 1 for a valid one turned to its check digits."""
    return int("".join(str(int(c, 36)) for c in account)) % 97


def _plain(name: str) -> str:
    """A name without its capitals, except for the first letter of each part."""
    return name.title() if name.isupper() else name


def _person(parts: list[str], titled: bool, opens: bool) -> tuple[int, int] | None:
    """Which of some capitalised words in a row, the first and the last, are a person's name.

    Where they open a sentence, a single letter may be a sentence of its own instead of an initial.
    """
    plain = [_plain(p) for p in parts]
    initial = [p[1] == "." for p in parts]
    if titled:
        return None if plain[0] in _NO_NAMES else (0, min(len(parts), 4) - 1)
    for first, name in enumerate(plain):
        if name in TITLES and first + 1 < len(parts):
            return first + 1, min(len(parts) - 1, first + 4)
        if name in _NO_NAMES:
            continue
        last = first + 1
        while last < len(parts) and (initial[last] or plain[last] in _GIVEN and last + 1 < len(parts)):
            last += 1
        if last >= len(parts) or plain[last] in _NO_NAMES:
            continue
        if name in _GIVEN or initial[first] and (last > first + 1 or first or not opens) or not initial[first] and last > first + 1 and initial[last - 1] or plain[last] in SURNAMES:
            return first, last + (last + 1 < len(parts) and plain[last + 1] in SURNAMES)
    return None


def _people(text: str) -> Iterator[tuple[int, int, str]]:
    """Given names, initials and surnames of the people in a text, and where one of their names stands alone."""
    known: dict[str, str] = {}
    runs = []
    for match in _CAPITALISED.finditer(text):
        start, end = match.span()
        places = [m.span() for m in _NAME_PART.finditer(text, start, end)]
        parts = [text[a:b] for a, b in places]
        titled = text[start - 2:start] == ". " and _TITLE_BEFORE.search(text, max(0, start - 12), start)
        opens = text[max(0, start - 3):start].rstrip(" \"'")[-1:] in ("", "\n", ".", "!", "?")
        found = _person(parts, bool(titled), opens) if titled or len(parts) > 1 else None
        kinds = {}
        if found:
            first, last = found
            for i in range(first, last + 1):
                surname = i == last or i > first and _plain(parts[i]) not in _GIVEN and parts[i][1] != "."
                kinds[i] = "surname" if surname else "given"
                if parts[i][1] != ".":
                    known.setdefault(_plain(parts[i]), kinds[i])
        runs.append((places, parts, kinds))
    if known:
        for places, parts, kinds in runs:
            for i, (place, part) in enumerate(zip(places, parts)):
                if kind := kinds.get(i) or known.get(_plain(part)):
                    yield *place, kind


def entities(text: str) -> Iterator[tuple[int, int, str]]:
    """``(start, end, kind)`` of each entity, in order; given names and surnames are entities of their own."""
    found = [(*m.span(), "card" if m.lastgroup == "gap" else m.lastgroup) for m in _ENTITY.finditer(text)
             if m.lastgroup != "iban" or _valid_account(m[0].replace(" ", ""))]
    at = 0
    for start, end, kind in sorted([*found, *_people(text)], key=lambda e: (e[0], -e[1])):
        if start >= at:
            yield start, end, kind
            at = end


def pseudonymise(text: str, surrogates: Surrogates) -> tuple[str, list[str]]:
    """The text with surrogates, and the kinds of the entities replaced."""
    found = list(entities(text))
    originals = {(kind, text[start:end]) for start, end, kind in found}
    new = {entity: surrogates.replace(*entity) for entity in originals}
    for _ in range(_RETRIES):
        if {value for _, value in originals}.isdisjoint(new.values()):
            break
        new = {(kind, value): surrogates.replace(kind, new[kind, value]) for kind, value in originals}
    out, at = [], 0
    for start, end, kind in found:
        out += text[at:start], new[kind, text[start:end]]
        at = end
    kinds = []
    for i, (start, _, kind) in enumerate(found):
        if kind not in ("given", "surname"):
            kinds.append(kind)
        elif not i or found[i - 1][2] != "given" or not _PARTICLES.issuperset(text[found[i - 1][1]:start].split()):
            kinds.append("name")  # a given name and what follows it are one
    return "".join([*out, text[at:]]), kinds


def with_surrogates(docs: DataFrame, secret: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, text, n_entities, kinds)`` per row of ``docs``, personal data replaced under the key ``secret``.

    Texts without personal data stay as they are; a null text stays null
    and has no entities.
    """
    own_key = blake2b(secret.encode()).digest()

    def make():
        surrogates = Surrogates(own_key)

        def row(doc, body):
            new, kinds = pseudonymise(body, surrogates) if body is not None else (None, [])
            yield doc, new, len(kinds), sorted(set(kinds))
        return row

    kind = docs.schema[key].dataType.simpleString()
    return map_rows(docs.select(key, text), f"`{key}` {kind}, text string, n_entities long, kinds array<string>", make)
