"""Statistical tests for whether a short string could have been drawn uniformly at random from its alphabet."""

from __future__ import annotations

import math
from collections import Counter
from string import ascii_lowercase as LOWER
from string import ascii_uppercase as UPPER
from string import digits as DIGITS

# Alphabets used to encode keys, smallest first, each split into character classes.
ENCODINGS = {
    "hex": (DIGITS, "abcdef"),
    "upper hex": (DIGITS, "ABCDEF"),
    "base32": ("234567", UPPER),
    "base36": (DIGITS, LOWER),
    "upper base36": (DIGITS, UPPER),
    "base62": (DIGITS, UPPER, LOWER),
    "base64": ("+/" + DIGITS, UPPER, LOWER),
    "base64url": ("-_" + DIGITS, UPPER, LOWER),
}
_SYMBOL_VALUES = {
    name: {symbol: value for value, symbol in enumerate("".join(classes))}
    for name, classes in ENCODINGS.items()
}


def infer_encoding(token: str) -> str | None:
    """Return the smallest encoding that covers the token, if any. Plain numbers and single-case words return None."""
    has_letters = any(map(str.isalpha, token))
    tail = token[1:]
    if (
        not has_letters
        or not any(map(str.isdigit, token))
        and (tail.islower() or tail.isupper())
    ):
        return None
    symbols = set(token)
    return next(
        (name for name, values in _SYMBOL_VALUES.items() if symbols <= values.keys()),
        None,
    )


def run_randomness_tests(token: str, encoding: str) -> dict[str, float]:
    """Return each test's p-value under the null hypothesis that the symbols are independent and uniform."""
    values = [_SYMBOL_VALUES[encoding][symbol] for symbol in token]
    base = len(_SYMBOL_VALUES[encoding])
    n = len(token)
    counts = Counter(token)
    classes = ENCODINGS[encoding]
    symbol_chi2 = sum(count**2 for count in counts.values()) * base / n - n
    class_chi2 = (
        sum(
            sum(counts[symbol] for symbol in chars) ** 2 * base / (n * len(chars))
            for chars in classes
        )
        - n
    )

    z_scores = [
        (value - (base - 1) / 2) / math.sqrt((base**2 - 1) / 12) for value in values
    ]
    lag_products = [left * right for left, right in zip(z_scores, z_scores[1:])]
    # A negative product ends a run above or below the alphabet's midpoint, which is expected half the time.
    sign_changes = sum(product < 0 for product in lag_products)
    return {
        "symbol uniformity": _chi_squared_tail(symbol_chi2, base - 1),
        "class uniformity": _chi_squared_tail(class_chi2, len(classes) - 1),
        "runs": math.erfc(abs(2 * sign_changes - (n - 1)) / math.sqrt(2 * (n - 1))),
        "serial correlation": math.erfc(
            abs(sum(lag_products)) / math.sqrt(2 * (n - 1))
        ),
    }


def randomness(token: str) -> float:
    """Return the p-values combined by Fisher's method: roughly uniform for random keys and near 0 for words."""
    if (encoding := infer_encoding(token)) is None:
        return 0.0
    p_values = run_randomness_tests(token, encoding).values()
    half_chi2 = -sum(math.log(max(p, 1e-100)) for p in p_values)
    return math.exp(-half_chi2) * sum(
        half_chi2**k / math.factorial(k) for k in range(len(p_values))
    )


def _chi_squared_tail(statistic: float, dof: int) -> float:
    """Return the chi-squared upper-tail probability using the Wilson-Hilferty approximation."""
    variance = 2 / (9 * dof)
    return (
        math.erfc(
            ((max(statistic, 0) / dof) ** (1 / 3) - 1 + variance)
            / math.sqrt(2 * variance)
        )
        / 2
    )
