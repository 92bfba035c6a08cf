"""Convert numeric amounts to Persian words."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    concat_ws,
    get,
    lit,
    split,
    when,
)

from hamgam.functions.text import as_column

# Persian number words: 1 to 19, the tens from 20, the hundreds, and the powers of a thousand.
ONE_TO_NINETEEN = "یک دو سه چهار پنج شش هفت هشت نه ده یازده دوازده سیزده چهارده پانزده شانزده هفده هجده نوزده".split()
TENS = "بیست سی چهل پنجاه شصت هفتاد هشتاد نود".split()
HUNDREDS = "صد دویست سیصد چهارصد پانصد ششصد هفتصد هشتصد نهصد".split()
SCALES = "هزار میلیون میلیارد تریلیون".split()
ZERO = "صفر"
MINUS = "منفی "
AND = " و "

LARGEST_AMOUNT = 1000 ** (len(SCALES) + 1) - 1


def _combine_number_words(prefixes: list[str], suffixes: list[str]) -> list[str]:
    return [
        AND.join(word for word in (prefix, suffix) if word)
        for prefix in prefixes
        for suffix in suffixes
    ]


_BELOW_HUNDRED = [
    "",
    *ONE_TO_NINETEEN,
    *_combine_number_words(TENS, ["", *ONE_TO_NINETEEN[:9]]),
]
_BELOW_THOUSAND = _combine_number_words(["", *HUNDREDS], _BELOW_HUNDRED)


def amount_words(amount: Column | str) -> Column:
    """Spell out an integer in Persian, returning null if it is null or has more than 15 digits.

    Each three-digit group takes a single lookup in a constant array.
    """
    amount = as_column(amount)
    word_lookup = split(lit(",".join(_BELOW_THOUSAND)), ",")
    groups = []
    for power, scale in enumerate(["", *(f" {word}" for word in SCALES)]):
        digits = F.abs(call_function("div", amount, lit(1000**power)) % 1000).cast(
            "int"
        )
        groups.insert(0, when(digits > 0, concat(get(word_lookup, digits), lit(scale))))
    sign = when(amount < 0, MINUS).otherwise("")
    return when(amount == 0, ZERO).when(
        amount.between(-LARGEST_AMOUNT, LARGEST_AMOUNT),
        concat(sign, concat_ws(AND, *groups)),
    )
