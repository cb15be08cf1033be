"""Pseudonyms for personal data that keep its format and its links.

Card numbers, phone numbers, network addresses, dates and the names in mail addresses are
permuted with a key inside their own format: the result is again a valid value of the kind.
Equal values get equal pseudonyms in every document, different ones stay different, and without
the key the original can't be told. The permutation is a Feistel network whose two halves are
shifted in turn by an amount that a keyed hash draws from the other half.

Everything is built from SQL functions and takes one pass over the texts, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.storage import fresh_name

ROUNDS = 8
FIRST_DAY, DAYS = "1900-01-01", (340, 215)  # 340 * 215 days reach to February 2100

#: Year first, or day and month in either order before the year.
DATE = "|".join([r"(?<![0-9-])(?:19|20)[0-9]{2}-[01][0-9]-[0-3][0-9](?![0-9-])"] + [
    rf"(?<![0-9]|[0-9]{by})(?:0?[1-9]|[12][0-9]|3[01]){by}(?:0?[1-9]|[12][0-9]|3[01]){by}(?:19|20)[0-9]{{2}}(?![0-9]|{by}[0-9])" for by in (r"\.", "/", "-")])
#: The country codes: all of one and two digits, and else three digits.
COUNTRY = r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9][0-9]{2})"
#: Numbers after a country code, by the sizes of their groups, and national ones as written in
#: North America, France, Spain and Germany. Digits next to letters belong to codes or hashes.
PHONE = "|".join([
    rf"(?<![0-9+]){COUNTRY}[ .-]?(?:\(0\) ?)?[1-9](?:[ .-]?[0-9]{{2}}){{4}}(?![0-9])",
    rf"(?<![0-9+]){COUNTRY}[ .-]?[1-9][0-9]{{1,2}}[ .-][0-9]{{2,3}}(?:[ .-][0-9]{{2}}){{2}}(?![0-9])",
    r"(?<![0-9+])\+[0-9]{1,3}[ .-]?(?:\([0-9]{2,4}\)|[0-9]{2,4})[ .-]?[0-9]{3,4}[ .-]?[0-9]{3,4}(?![0-9])",
    rf"(?<![0-9+]){COUNTRY}[ .-]?(?:\(0\) ?)?[1-9][0-9]{{1,4}}[ /.-][0-9]{{4,8}}(?![0-9])",
    r"(?:\([2-9][0-9]{2}\) ?|(?<![0-9A-Za-z])[2-9][0-9]{2}[ .-])[2-9][0-9]{2}[ .-][0-9]{4}(?![0-9A-Za-z])",
    r"(?<![0-9A-Za-z])0[1-9](?:(?: [0-9]{2}){4}|(?:\.[0-9]{2}){4}|(?:-[0-9]{2}){4}|[0-9]{8})(?![0-9A-Za-z])",
    r"(?<![0-9A-Za-z])[6-9][0-9]{2}(?: [0-9]{2}){3}(?![0-9A-Za-z])",
    r"(?<![0-9A-Za-z])[6-9][0-9]{2} [0-9]{3} [0-9]{3}(?![0-9A-Za-z])",
    r"(?<![0-9A-Za-z])[89][0-9] [0-9]{3} [0-9]{2} [0-9]{2}(?![0-9A-Za-z])",
    r"(?:\(0[1-9][0-9]{1,4}\) ?|(?<![0-9A-Za-z])0[1-9][0-9]{1,4}(?: ?[/-] ?| ))[1-9](?:[0-9]{4,7}|[0-9]{2} [0-9]{4,5}|[0-9](?: [0-9]{2}){2,3})(?![0-9A-Za-z])",
])
#: What stays of a phone number: the country code, or the trunk zero and the digit after it.
LEAD = rf"^(?:{COUNTRY}(?:[ .-]?\(0\))?[^0-9]*[1-9]?|\(?0?[1-9])"

#: How each kind is written. Anchors keep every match at the start of its run of characters.
PATTERNS = {
    "mail": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "address": r"(?<![0-9.])(?:(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?![0-9]|\.[0-9])",
    "date": DATE,
    "phone": PHONE,
}
ANY = "|".join(PATTERNS.values())

#: How card numbers are grouped, the most common first; the separator is a blank or a hyphen.
CARD_GROUPS = ((4, 4, 4, 4), (4, 6, 5), (4, 6, 4), (4, 3, 3, 3), (4, 4, 4, 4, 3))
#: Numbers that may be cards: one in each known grouping, whatever stands next to it; a run of
#: digits; and digits grouped in any way, if no other number stands next to them. All are
#: lookaheads, so that numbers which overlap are each found.
CARDS = tuple(rf"(?<![0-9])(?=({form})(?![0-9]))" for form in (
    *("|".join(by.join(f"[0-9]{{{n}}}" for n in groups) for by in " -") for groups in CARD_GROUPS),
    "[0-9]{13,19}",
)) + (r"(?<![0-9])(?<![0-9][ -])(?=([0-9](?:[ -]?[0-9]){12,18})(?![ -]?[0-9]))",)


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` applied to ``value``, which is computed once."""
    return F.transform(F.array(value), use)[0]


def drawn(key: str, turn: Column, half: Column) -> Column:
    """A keyed hash as 64 hex digits."""
    return F.sha2(F.concat_ws("|", F.lit(key), turn.cast("string"), half.cast("string")), 256)


def number(digest: Column, at: Column | int = 1) -> Column:
    """Eight hex digits of a hash as a number."""
    return F.conv(F.substring(digest, at, 8), 16, 10).cast("long")


def shifted(text: Column, digest: Column) -> Column:
    """Each digit and letter moved on within its own kind by the hash; other characters stay."""
    def move(char: Column, at: Column) -> Column:
        code, by = F.ascii(char), number(digest, 1 + F.pmod(at * 5, F.lit(57)))
        def within(first: int, size: int) -> Column:
            return F.char(F.lit(first) + F.pmod(code - first + by, F.lit(size)))
        return (F.when(code.between(48, 57), within(48, 10)).when(code.between(97, 122), within(97, 26))
                .when(code.between(65, 90), within(65, 26)).otherwise(char))
    chars = F.filter(F.split(text, ""), lambda c: c != "")
    return bound(digest, lambda d: F.array_join(F.transform(chars, lambda c, i: move(c, i)), ""))


def permuted_text(text: Column, key: str) -> Column:
    """Feistel network over the two halves of a string of digits and letters."""
    def turn(state: Column, number_: Column) -> Column:
        half = F.floor(F.length(state) / 2).cast("int")
        left, right = F.substring(state, F.lit(1), half), F.substring(state, half + 1, F.length(state))
        return (F.when(number_ % 2 == 0, F.concat(left, shifted(right, drawn(key, number_, left))))
                .otherwise(F.concat(shifted(left, drawn(key, number_, right)), right)))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), text, turn)


def permuted_number(value: Column, high: int, low: int, key: str) -> Column:
    """Feistel network over the numbers below high * low."""
    def turn(state: Column, number_: Column) -> Column:
        a, b = F.floor(state / low).cast("long"), state % low
        return (F.when(number_ % 2 == 0, a * low + (b + number(drawn(key, number_, a))) % low)
                .otherwise((a + number(drawn(key, number_, b))) % high * low + b))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), value.cast("long"), turn)


def walked(value: Column, step: Callable[[Column], Column], fits: Callable[[Column], Column]) -> Column:
    """``step`` applied until the result fits: a permutation of the values that fit, if ``step``
    is one of all values. With at least a third of them fitting, 64 steps are always enough."""
    def turn(state: Column, _: Column) -> Column:
        return F.when(state["fits"], state).otherwise(bound(step(state["value"]), lambda v: F.struct(v.alias("value"), fits(v).alias("fits"))))
    return F.aggregate(F.sequence(F.lit(1), F.lit(64)), F.struct(value.alias("value"), F.lit(False).alias("fits")), turn, lambda s: s["value"])


def permuted_date(value: Column, key: str) -> Column:
    """Another date in the same layout, the same one for a day in every layout.

    Days up to the 12th stay so, and later ones too: the order of day and month can then be told
    from the result as from the original. Where it can't, points mean that the day comes first.
    """
    parts, first = F.split(value, "[./-]"), F.date_add(F.lit(FIRST_DAY).cast("date"), 0)

    def read(*order: int) -> Column:
        return F.try_to_date(F.concat_ws("-", parts[order[0]], *[F.lpad(parts[i], 2, "0") for i in order[1:]]), "yyyy-MM-dd")

    def written(day: Column, *order: str) -> Column:
        numbers = [F.date_format(day, f) for f in order]
        return F.concat(*[piece for i, n in enumerate(numbers) for piece in (
            F.when(F.length(parts[i]) == 1, F.regexp_replace(n, "^0", "")).otherwise(n),
            *([F.regexp_extract(value, "[./-]", 0)] if i < 2 else []))])

    def moved(day: Column) -> Column:
        late = F.dayofmonth(day) > 12
        number_ = walked(F.datediff(day, first).cast("long"), lambda n: permuted_number(n, *DAYS, key + "date"),
                         lambda n: (F.dayofmonth(F.date_add(first, n.cast("int"))) > 12) == late)
        return F.date_add(first, number_.cast("int"))

    def in_layout(order: tuple[int, ...], form: tuple[str, ...]) -> Column:
        return bound(read(*order), lambda d: F.when(d.isNotNull(), bound(moved(d), lambda n: written(n, *form))))

    def as_read(*layouts: tuple[tuple[int, ...], tuple[str, ...]]) -> Column:
        return F.coalesce(*[in_layout(*layout) for layout in layouts], value)

    day_first, month_first = ((2, 1, 0), ("dd", "MM", "yyyy")), ((2, 0, 1), ("MM", "dd", "yyyy"))
    return (F.when(F.length(parts[0]) == 4, as_read(((0, 1, 2), ("yyyy", "MM", "dd"))))
            .when(value.contains("."), as_read(day_first, month_first)).otherwise(as_read(month_first, day_first)))


def permuted_phone(value: Column, key: str) -> Column:
    """Another phone number in the same layout, with the same lead."""
    def after(lead: Column) -> Column:
        rest = F.substring(value, F.length(lead) + 1, F.length(value))
        return F.concat(lead, bound(rest, lambda r: laid_out(walked(
            F.regexp_replace(r, "[^0-9]", ""), lambda n: permuted_text(n, key + "phone"),
            lambda n: F.concat(lead, laid_out(n, r)).rlike(f"^(?:{PHONE})$")), r)))
    return bound(F.regexp_extract(value, LEAD, 0), after)


def check_sum(digits: Column) -> Column:
    """The Luhn sum of a string of digits, whose last counts once."""
    chars = F.reverse(F.filter(F.split(digits, ""), lambda c: c != ""))
    return F.aggregate(F.transform(chars, lambda c, i: F.when(i % 2 == 0, c.cast("int")).otherwise(
        c.cast("int") * 2 - F.when(c.cast("int") > 4, 9).otherwise(0))), F.lit(0), lambda a, b: a + b)


def valid_cards(text: Column) -> Column:
    """The different numbers in a text that are laid out like a card's and pass the check digit."""
    near = F.flatten(F.array(*[F.regexp_extract_all(text, F.lit(form), F.lit(1)) for form in CARDS]))
    valid = F.filter(F.array_distinct(near), lambda n: check_sum(F.regexp_replace(n, "[^0-9]", "")) % 10 == 0)
    return F.when(text.rlike("[0-9](?:[ -]?[0-9]){12}"), valid).otherwise(F.array().cast("array<string>"))


def laid_out(digits: Column, form: Column) -> Column:
    """``form`` with its digits replaced by ``digits``, in order."""
    chars = F.filter(F.split(form, ""), lambda c: c != "")
    return F.array_join(F.transform(chars, lambda c, i: F.when(
        c.rlike("[0-9]"), F.substring(digits, F.length(F.regexp_replace(F.substring(form, F.lit(1), i + 1), "[^0-9]", "")), F.lit(1))).otherwise(c)), "")


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of a valid card number or a value matched by one of PATTERNS; a date that doesn't exist stays."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    octets = F.aggregate(F.split(value, "\\."), F.lit(0).cast("long"), lambda a, b: a * 256 + b.cast("long"))

    def card(number_: Column) -> Column:
        body = permuted_text(F.substring(number_, F.lit(1), F.length(number_) - 1), key + "card")
        return bound(body, lambda b: F.concat(b, F.pmod(-check_sum(F.concat(b, F.lit("0"))), F.lit(10)).cast("string")))

    return (F.when(value.contains("@"), F.concat(permuted_text(F.substring_index(value, "@", 1), key + "mail"), F.lit("@"), F.substring_index(value, "@", -1)))
            .when(value.rlike(r"^[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+$"), bound(
                permuted_number(octets, 1 << 16, 1 << 16, key + "address"),
                lambda n: F.concat_ws(".", *[F.shiftright(n, s).bitwiseAND(F.lit(255)).cast("string") for s in (24, 16, 8, 0)])))
            .when(value.rlike("^[0-9]{1,4}([./-])[0-9]{1,2}\\1[0-9]{1,4}$") & value.rlike(f"^(?:{DATE})$"), permuted_date(value, key))
            .when(value.startswith("+") | (F.length(digits) < 13), permuted_phone(value, key))
            .otherwise(laid_out(card(digits), value)))


def pseudonymized(docs: DataFrame, key: str, count: str = "n_replaced") -> DataFrame:
    """``docs`` with the personal data in its column text replaced, and the number of values
    replaced in a new column ``count`` (with underscores at its end if the name is taken).

    Texts without personal data, NULL and empty ones are unchanged; so are numbers that fail
    their check digit and dates that don't exist. All other columns stay as they are.
    """
    values, new, cards = fresh_name(docs, "_values"), fresh_name(docs, "_new"), fresh_name(docs, "_cards")
    # Only the check digit tells where a card number starts among other numbers, so the valid
    # ones are looked up first and then matched as they are written.
    has_card = F.size(cards) > 0
    pattern = F.when(has_card, F.concat(F.lit(PATTERNS["mail"] + "|(?<![0-9])(?:"), F.array_join(cards, "|"), F.lit(")(?![0-9])|" + ANY))).otherwise(F.lit(ANY))
    gaps = F.split("text", pattern, -1)
    pieces = F.zip_with(gaps, F.col(new), lambda gap, value: F.concat(gap, F.coalesce(value, F.lit(""))))
    changed = F.size(F.filter(F.zip_with(values, new, lambda a, b: a != b), lambda x: x))
    return (docs.withColumn(cards, valid_cards(F.col("text")))
            .withColumn(values, F.when(has_card | F.col("text").rlike(ANY), F.regexp_extract_all("text", pattern, F.lit(0))))
            .withColumn(new, F.transform(values, lambda v: pseudonym(v, key)))
            .withColumn(fresh_name(docs, count), F.when(F.col(new).isNotNull(), changed).otherwise(0))
            .withColumn("text", F.when(F.col(new).isNotNull(), F.array_join(pieces, "")).otherwise(F.col("text")))
            .drop(values, new, cards))
