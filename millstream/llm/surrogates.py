"""Personal data and secrets replaced by keyed surrogates of the same kind, script and format."""

from __future__ import annotations

import hmac
import random
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millstream.llm.shared import cut, extended, slices, stored

#: Forms of address and the gender they tell.
TITLES = {"Mr": "m", "Mister": "m", "Sir": "m", "Mrs": "f", "Ms": "f", "Miss": "f", "Madam": "f",
          "Herr": "m", "Herrn": "m", "Frau": "f", "Monsieur": "m", "Madame": "f", "Mademoiselle": "f",
          "Señor": "m", "Señora": "f", "Señorita": "f", "Господин": "m", "Госпожа": "f"}
#: Given names by script and gender; a name of another list's gender is never its surrogate.
GIVEN = {
    ("latin", "m"): "James John Robert Michael William David Thomas Charles Daniel Matthew Peter Andreas Stefan "
                    "Jürgen Wolfgang Pierre Jacques François Antoine Carlos José Miguel Javier Fernando".split(),
    ("latin", "f"): "Mary Patricia Jennifer Linda Elizabeth Barbara Susan Jessica Sarah Karen Anna Sabine Petra "
                    "Ursula Monika Marie Camille Isabelle Nathalie Carmen María Lucía Elena Isabel".split(),
    ("cyrillic", "m"): "Иван Алексей Дмитрий Сергей Андрей Николай Михаил Владимир Павел Олег".split(),
    ("cyrillic", "f"): "Анна Мария Елена Ольга Наталья Татьяна Ирина Светлана Екатерина Людмила".split(),
}
GENDER = {name: gender for (_, gender), names in GIVEN.items() for name in names}
#: Syllables of made-up family names.
SYLLABLES = {"latin": "ba be bor da del dor fa fen gar hal hol ka kel lan lin mar mel nor pal per ran rod sal ser tan tor val wen".split(),
             "cyrillic": "ба бор вал гор дан дор ка кол лан лин мар мел нов пал пет ран ром сав сер тар тор".split()}

_CAPITAL = r"[A-ZÀ-ÖØ-ÞА-ЯЁ][a-zß-öø-ÿа-яё]+(?:-[A-ZÀ-ÖØ-ÞА-ЯЁ][a-zß-öø-ÿа-яё]+)?"
#: Words before a secret.
_LABEL = "password|passwd|passwort|passphrase|api[_-]?key|access[_-]?key|secret[_-]?key|client[_-]?secret|token"
#: Phone numbers as written in Germany, France, Spain and Russia, and with a country code.
_NATIONAL = (r"(?<![\w+.,/-])(?:0[1-9](?:[ .-]\d{2}){4}|(?:\(0[1-9]\d{1,3}\) ?|0[1-9]\d{1,3}(?: ?[/-] ?| ))(?:\d{5,8}|\d{2,4}(?: \d{2,4}){1,3})"
             r"|[6-9]\d{2}(?: \d{2}){3}|9\d \d{3} \d{2} \d{2}|8[ -]?(?:\(\d{3,5}\)|\d{3})[ -]?\d{1,3}-\d{2}-\d{2})(?![\w-])")
_ABROAD = (r"(?<![\w+])\+1[ .-]?(?:\(\d{3}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![\w-])"
           r"|(?<![\w+])(?:\+|00)[1-9]\d{0,2}[ .-]?(?:\(\d\) ?)?(?:\(\d{1,5}\)|\d{1,5})[ ./-]"
           r"(?:\d{5,9}|\d{2,4}(?:[ .-]\d{2,4}){1,3})(?![\w-]|\.\d)")
#: What counts as private, in the order of precedence.
KINDS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "secret": r"(?<![A-Za-z0-9])(?:AKIA|ASIA)[A-Z0-9]{16}(?![A-Za-z0-9])"
              r"|(?<![A-Za-z0-9])(?:[0-9a-f]{32,}|[0-9A-F]{32,})(?![A-Za-z0-9])"
              r"|(?<![A-Za-z0-9_-])eyJ[\w-]{8,}\.[\w-]+\.[\w-]*"
              r"|-----BEGIN (?:[A-Z]+ )*PRIVATE KEY(?: BLOCK)?-----(?P<key>(?:[^-]|-(?!----))+(?=-----END )|(?:\s+[A-Za-z0-9+/=]{16,})+)"
              rf"|(?i:{_LABEL})[\"']?[ \t]*[:=][ \t]*[\"']?(?P<value>(?<=\")[^\"\n]+(?=\")|(?<=')[^'\n]+(?=')|[^\s\"',;]*[^\s\"',;.)\]}}>])",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\d|\.\d)",
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "card": r"(?<![\d-])[2-6]\d{3}(?:[ -]?\d{4}){2}[ -]?\d{3,4}(?![\d-])|(?<![\d-])3[47]\d{2}[ -]?\d{6}[ -]?\d{5}(?![\d-])",
    "phone": rf"{_ABROAD}|{_NATIONAL}|"
             r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{2,4}[ .-])\d{3,4}[ .-]\d{3,4}(?![\w-])|(?<![\w+])\+\d{9,14}(?!\d)",
    "title": rf"\b(?:{'|'.join(TITLES)})\b\.? {_CAPITAL}(?: {_CAPITAL})?",
    "name": rf"\b(?:{'|'.join(GENDER)}) {_CAPITAL}",
}
PRIVATE = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in KINDS.items()))
#: A text without digits, @, long runs of a to f, parts of the labels and starts of secrets, titles and given names
#: holds nothing private.
HINT, LONG_HEX, PARTS = re.compile("[0-9@]"), re.compile("[a-fA-F]{32}"), ("pass", "token", "key", "secret", "akia", "asia", "eyj")
CAPITALS, NAMED = re.compile(r"[A-ZА-Я]\w+"), {*TITLES, *GENDER}
NUMBERS = {"ip", "ssn", "card", "phone"}


def find_private(text: str) -> list[tuple[str, str, int, int]]:
    """Kind, canonical value, start and end of each private part of a text.

    Numbers are the same whatever their layout, e-mail addresses whatever their case. A
    name gives its given and family name, so that either is recognised on its own.
    """
    found = []
    if not HINT.search(text) and NAMED.isdisjoint(CAPITALS.findall(text)) and not LONG_HEX.search(text):
        lower = text.lower()
        if not any(part in lower for part in PARTS):
            return found
    for m in PRIVATE.finditer(text):
        kind, raw = m.lastgroup, m[0]
        if kind in ("title", "name"):
            found += _names(kind, raw, m.start())
        elif kind == "ip":
            found.append((kind, raw, *m.span()))
        elif kind == "card" and not _is_card(raw):
            continue
        elif kind == "secret" and (part := "key" if m["key"] else "value" if m["value"] else None):
            if re.search(r"\w", m[part]):
                found.append((kind, m[part], *m.span(part)))
        elif kind in NUMBERS:
            found.append((kind, re.sub(r"\D", "", raw), *m.span()))
        else:
            found.append((kind, raw.lower() if kind == "email" else raw, *m.span()))
    return found


def _names(kind: str, raw: str, start: int) -> Iterator[tuple[str, str, int, int]]:
    words = [(w[0], start + w.start(), start + w.end()) for w in re.finditer(r"[^\s.]+", raw)]
    gender = TITLES[words.pop(0)[0]] if kind == "title" else GENDER[words[0][0]]
    if len(words) > 1:
        name, *span = words.pop(0)
        yield f"given {GENDER.get(name, gender)}", name, *span
    for name, *span in words:
        yield "family", name, *span


def _other_host(key: bytes, network: str, host: int, bits: int) -> int:
    """Another host of a private network; different hosts get different ones, even if all of them occur.

    The step to the next host in an order that the key decides. Rounds of halves give a host's place in that order.
    """
    half = bits // 2

    def mixed(number: int, rounds: range) -> int:
        left, right = number >> half, number & (1 << half) - 1
        for k in rounds:
            digest = hmac.digest(key, f"{network}\0{k}\0{right}".encode(), "sha256")
            left, right = right, left ^ int.from_bytes(digest[:4]) & (1 << half) - 1
        return right << half | left  # halves changed places, so the same rounds backwards undo this

    return mixed((mixed(host, range(4)) + 1) % (1 << bits), range(3, -1, -1))


def surrogate(key: bytes, kind: str, value: str, attempt: int) -> str:
    """The ``attempt``-th surrogate of a value, decided by the key; without the key it tells nothing."""
    draw = random.Random(hmac.digest(key, f"{kind}\0{value}\0{attempt}".encode(), "sha256"))
    script = "cyrillic" if re.search("[А-Яа-яЁё]", value) else "latin"
    if kind.startswith("given"):
        name = draw.choice(GIVEN[script, kind[-1]])
        return name if attempt < 8 else f"{name}-{draw.choice(GIVEN[script, kind[-1]])}" + "" .join(
            draw.choice(SYLLABLES[script]) for _ in range(attempt // 8 - 1))
    if kind == "family":
        return "".join(draw.choice(SYLLABLES[script]) for _ in range(3 + attempt // 4)).capitalize()
    if kind == "ip":
        parts = list(map(int, value.split(".")))
        keep = 1 if parts[0] in (10, 127) else 2 if parts[:2] == [192, 168] else 0
        if not keep:
            return ".".join(str(draw.randint(11 if k == 0 else 1, 126 if k == 0 else 254)) for k in range(4))
        other = _other_host(key, ".".join(map(str, parts[:keep])), int.from_bytes(parts[keep:]), 8 * (4 - keep))
        return ".".join(map(str, [*parts[:keep], *other.to_bytes(4 - keep)]))
    if kind == "email":
        user, host = value.rsplit("@", 1)
        name, top = host.rsplit(".", 1)
        same = random.Random(hmac.digest(key, f"host\0{name}".encode(), "sha256"))  # one host stays one host
        return f"{_shuffled(user, draw)}{draw.randint(0, 9) if attempt > 3 else ''}@{_shuffled(name, same)}.{top}"
    if kind in NUMBERS:
        keep = {"card": 2, "ssn": 0}.get(kind, 2 if value[0] == "0" else max(1, len(value) - 10))
        digits = value[:keep] + str(draw.randint(2, 9)) + "".join(str(draw.randint(0, 9)) for _ in value[keep + 1:])
        return digits[:-1] + _luhn_digit(digits[:-1]) if kind == "card" else digits
    keep = 4 if kind == "iban" or re.match("AKIA|ASIA|eyJ", value) else 0
    if kind == "secret":  # short ones run out of others of their length
        value += "a" * (attempt // 4)
    return (value[:2] + f"{draw.randint(2, 98):02d}" if kind == "iban" else value[:keep]) + _shuffled(value[keep:], draw)


def _shuffled(text: str, draw: random.Random) -> str:
    """Other characters of the same classes; hexadecimal text stays hexadecimal."""
    lower = "abcdef" if re.fullmatch("[0-9a-f]{8,}|[0-9A-F]{8,}", text) else "abcdefghijklmnopqrstuvwxyz"
    return "".join(str(draw.randint(0, 9)) if c.isdigit() else draw.choice(lower) if c.islower()
                   else draw.choice(lower.upper()) if c.isupper() else c for c in text)


def _is_card(raw: str) -> bool:
    """Whether the check digit is right; other long numbers stay in the text."""
    digits = re.sub(r"\D", "", raw)
    return _luhn_digit(digits[:-1]) == digits[-1]


def _luhn_digit(digits: str) -> str:
    """The check digit behind ``digits``."""
    total = sum(int(d) if k % 2 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(reversed(digits)))
    return str(-total % 10)


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """``kind``, ``value``, ``surrogate`` for distinct ``entities(kind, value)``.

    No two values of a kind get the same surrogate, and none gets a value that occurs:
    values whose draw is taken draw again, with more letters in the end. Only hosts of private
    networks may get one that occurs, as all of them can; they still differ from each other.
    """
    def draw(attempt: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                made = [surrogate(key, k, v, attempt) for k, v in zip(*(c.to_pylist() for c in batch.columns))]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(made, pa.string())], ["kind", "value", "surrogate"])
        return run

    schema = "kind string, value string, surrogate string"
    free_to_all = r"^(10|127|192\.168)\."
    taken = entities.where(~((F.col("kind") == "ip") & F.col("value").rlike(free_to_all))).select("kind", F.col("value").alias("surrogate"))
    todo, done, attempt = entities, None, 0
    while True:
        drawn = todo.mapInArrow(draw(attempt), schema)
        free = drawn.groupBy("kind", "surrogate").agg(F.min("value").alias("value")).join(taken, ["kind", "surrogate"], "left_anti")
        won = cut(free.select("kind", "value", "surrogate"))
        done = won if done is None else done.unionByName(won)
        todo = cut(todo.join(won, ["kind", "value"], "left_anti"))
        if todo.isEmpty():
            return done
        taken, attempt = taken.unionByName(won.select("kind", "surrogate")), attempt + 1


def replace_private(docs: DataFrame, key: bytes) -> DataFrame:
    """``docs`` with surrogates in ``text`` and the number of replaced parts in ``n_replaced``.

    The same value gets the same surrogate in all documents. Every row comes back with its
    other columns unchanged, repeated rows too; null and empty texts stay as they are.
    """
    docs = docs.drop("n_replaced")
    names = docs.columns
    spans = "_spans array<struct<kind:string,value:string,start:int,end:int>>"

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("value", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        fields = ("kind", "value", "start", "end")
        for batch in slices(batches):
            found = [[dict(zip(fields, x)) for x in find_private(t or "")] for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, kind)], [*batch.schema.names, "_spans"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts, counts = [], []
            for text, found, made in zip(*(batch.column(c).to_pylist() for c in ("text", "_spans", "_made"))):
                new, at = [], 0
                made = {(m["kind"], m["value"]): m["surrogate"] for m in made or []}
                for s in found:
                    new += [text[at:s["start"]], _laid_out(text[s["start"]:s["end"]], s["kind"], made[s["kind"], s["value"]])]
                    at = s["end"]
                texts.append("".join([*new, text[at:]]))
                counts.append(len(found))
            columns = {**{c: batch.column(c) for c in names}, "text": pa.array(texts, pa.string()), "n_replaced": pa.array(counts, pa.int32())}
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    marked = docs.mapInArrow(find, extended(docs, spans)).withColumn("_row", F.monotonically_increasing_id())
    marked = stored(marked, "private")
    clean, marked = marked.where(F.size("_spans") == 0), marked.where(F.size("_spans") > 0)
    mentions = marked.select("_row", F.explode("_spans").alias("s")).select("_row", "s.kind", "s.value").distinct()
    made = assign_surrogates(cut(mentions.select("kind", "value").distinct()), key)
    by_row = (mentions.join(made, ["kind", "value"]).groupBy("_row")
              .agg(F.collect_list(F.struct("kind", "value", "surrogate")).alias("_made")))
    replaced = marked.join(by_row, "_row", "left").drop("_row").mapInArrow(write, extended(docs, "n_replaced int"))
    return clean.select(*names, F.lit(0).alias("n_replaced")).unionByName(replaced)


def _laid_out(raw: str, kind: str, made: str) -> str:
    """Digits of a number in the layout that the text has."""
    if kind not in NUMBERS or kind == "ip":
        return made
    digits = iter(made)
    return re.sub(r"\d", lambda _: next(digits), raw)
