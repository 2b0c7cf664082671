"""Generated examples of personal data that keeps no exact form, and of what only resembles it.

Every example is a phrase as it stands in ordinary texts, with a value made up from
a pattern. A number may be a telephone number after one phrase and an order number
after another, so patterns and phrases are combined. All values are random.
"""

from __future__ import annotations

import itertools

import numpy as np

# In a pattern, N is any digit and the other letters in braces are parts of a date or an address.
CONTACT = [
    "call ", "call me at ", "Phone: ", "phone number: ", "tel ", "Tel. ", "mobile no. ", "fax: ", "reach us on ", "my cell is ",
    "Telefon: ", "ruf an unter ", "llámame al ", "teléfono ", "appelez le ", "tél. : ",
]
PLAIN = ["", "and then ", "it was ", "see also ", "we wrote (", "und dann ", "para la ", "avec "]
RECORD = [
    "order ", "order no. ", "Order number: ", "invoice ", "ref. ", "ticket #", "id: ", "serial ", "version ", "build ", "ISBN ",
    "Bestellung ", "Rechnung Nr. ", "pedido ", "factura ", "commande ", "facture ",
]
INSIDE = ["token be", "key x", "file_", "img"]

CLEAR_PHONES = ["(NNN) NNN-NNNN", "(NNN)NNN-NNNN", "NNN-NNN-NNNN", "NNN.NNN.NNNN", "(0NN) NNNNNNN", "(0NNN) NNNNNN", "0N NN NN NN NN", "00NN NN NNNNNNN"]
BARE_PHONES = ["NNNNNNNNNN", "NNN NNN NNN", "NNN NNN NNNN", "NNN-NNNN", "0NN NNNNNNNN", "0NNN-NNNNNN", "0NNNNNNNNNN"]
DATES = ["{Y}-{M}-{D}", "{D}.{M}.{Y}", "{D}-{M}-{Y}", "{Y}{M}{D}", "{Y}.{M}.{D}", "{Y}-{M}-{D} NN"]
RECORDS = [
    "NNNNNNNN", "NNN-NNNNNNN-NNNNNNN", "NNNN-NNNNNN", "978-N-NN-NNNNNN-N", "NNNNNNNNNNNNNNNN", "NNNNNNNNNNNNNNNNNNNNNN",
    "N.N.NNNNN.NNNN", "NN.N.NNNN.NN", "N.NN.NNN.N", "N.NNNNNNNN", "N NNN NNN", "NN.NNN.NNN", "{Y}-{Y}",
]

MAIL_PHRASES = ["", "mail ", "write to ", "E-mail: ", "contact ", "ask ", "Kontakt: ", "escribe a ", "écrire à "]
ADDRESSES = [
    "{w} [at] {w} [dot] {t}", "{w}.{w} (at) {w} (dot) {t}", "{w}[at]{w}[dot]{t}", "{w}NN(at){w}.{t}", "{w} [at] {w}.{t}",
    "{w}@{w} [dot] {t}", "{w}_{w} [AT] {w} [DOT] {w} [DOT] {t}",
]
NO_ADDRESSES = ["{w}@{w}", "{w} (at) {w}", "{w} [at] NN", "{w}[at]", "{w}@NN", "{w} (at) {w}-{w}"]
GROUPS = [
    (CONTACT + PLAIN, CLEAR_PHONES, True), (CONTACT, BARE_PHONES, True), (MAIL_PHRASES, ADDRESSES, True),
    (RECORD + INSIDE, BARE_PHONES + ["NNN-NNN-NNNN", "NNN.NNN.NNNN"], False), (PLAIN, ["NNNNNNNNNN", "NNN NNN NNN"], False),
    (CONTACT + PLAIN + RECORD, DATES, False), (PLAIN + RECORD + INSIDE, RECORDS, False), (MAIL_PHRASES, NO_ADDRESSES, False),
]
COPIES = 6


def labelled_examples() -> list[tuple[str, bool, bool]]:
    """(text, whether its value is personal, whether it is held out), the same in every call.

    A phrase and a pattern held out together are never learned together.
    """
    rng = np.random.default_rng(0)

    def word() -> str:
        return "".join(rng.choice(list("abcdefghijklmnoprstuvw"), rng.integers(2, 9)))

    def filled(pattern: str) -> str:
        for name, value in {
            "{Y}": lambda: str(rng.integers(1950, 2040)),
            "{M}": lambda: f"{rng.integers(1, 13):02}",
            "{D}": lambda: f"{rng.integers(1, 29):02}",
            "{t}": lambda: str(rng.choice(["com", "org", "net", "de", "es", "fr", "info"])),
            "{w}": word,
            "N": lambda: str(rng.integers(10)),
        }.items():
            first, *rest = pattern.split(name)
            pattern = first + "".join(value() + part for part in rest)
        return pattern

    examples = []
    for phrases, patterns, personal in GROUPS:
        for phrase, pattern in itertools.product(phrases, patterns):
            held_out = bool(rng.random() < 0.4)
            examples += [(f"{phrase}{filled(pattern)}, ", personal, held_out) for _ in range(COPIES)]
    return examples
