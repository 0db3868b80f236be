"""Tests for supplier entity resolution. All company names are fictional."""

from random import Random

from sparestock.config import RECEIVED
from sparestock.plans import suppliers
from tests.comparison import collect_sorted_rows
from tests.tables import day, invoice, ledger_entry, order, product, terms

FRIO = "Frío del Norte S.A."
NEIL = "O'Neil Repuestos S.R.L."


def listed(*names):
    return [
        terms(f"{n}.0", 10, 5, supplier_name=name) for n, name in enumerate(names, 1)
    ]


def test_name_variants_resolve_to_closest_unambiguous_match(spark, tables):
    expected = {
        " FRIO DEL NORTE SA": (FRIO, "1", "same_name"),
        "Frío del NorteS.A.": (FRIO, "1", "same_name"),
        "Frío del Norte": (FRIO, "1", "legal_form"),
        "Frío del Nrte S.A.": (FRIO, "1", "typo"),
        "Frío del Nrte": (FRIO, "1", "legal_form"),
        "ONeil Repuestos S.R.": (NEIL, "2", "typo"),
        "Electro Pampa": ("Electro Pampa Importadora S.A.", "3", "shortened"),
        "Gemelos Unidos": ("Gemelos Unidos", None, "ambiguous"),
        "Stranger Ltd": ("Stranger Ltd", None, "same_name"),
    }
    similar_names = ["Gemelos Unidos S.A.", "Gemelos Unidos S.R.L."]
    data_dir = tables(
        supplier_terms=listed(
            FRIO, NEIL, "Electro Pampa Importadora S.A.", *similar_names
        ),
        invoice_exports=[
            invoice("1", variant) for variant in [*expected, None, " ", "TODOS"]
        ],
        products=[product("A", supplier="Frío del Corte S.A.")],
    )
    resolved_df = suppliers.supplier_identity_resolution(spark, data_dir)
    invoice_matches_df = resolved_df.filter("source = 'invoice_exports'")
    matches = collect_sorted_rows(
        invoice_matches_df, "spelling", "identity", "supplier_id", "method"
    )
    assert {row[0]: row[1:] for row in matches} == expected
    # Buyer-maintained names remain separate entities, regardless of similarity.
    assert resolved_df.filter(
        "source != 'invoice_exports' and spelling != identity"
    ).isEmpty()


def test_corrupted_names_resolve_to_original_supplier(spark, tables):
    rng = Random(4)
    syllables = [consonant + vowel for consonant in "bdfklmprt" for vowel in "aeiou"]
    names = [
        f"{''.join(rng.choices(syllables, k=4)).title()} {rng.choice(['Frío', 'Repuestos'])} S.A."
        for _ in range(400)
    ]

    def corrupt_name(name):
        index = rng.randrange(len(name))
        return rng.choice(
            [name.upper(), name[:-5], name[:index] + name[index + 1 :], f" {name} "]
        )

    expected = {corrupt_name(name): name for name in names for _ in range(3)}
    data_dir = tables(
        supplier_terms=listed(*names),
        invoice_ledger=[ledger_entry("1", variant) for variant in expected],
    )
    resolved_df = suppliers.supplier_identity_resolution(spark, data_dir)
    assert (
        dict(
            collect_sorted_rows(
                resolved_df.filter("source = 'invoice_ledger'"), "spelling", "identity"
            )
        )
        == expected
    )


def test_unmatched_invoices_suggest_open_order_of_resolved_supplier(spark, tables):
    data_dir = tables(
        supplier_terms=listed(FRIO, NEIL),
        purchase_orders=[
            order("closed", RECEIVED, supplier=FRIO, order_date=day(-90)),
            order("old", supplier=FRIO.upper(), order_date=day(-60)),
            order("new", supplier=FRIO),
        ],
        invoice_exports=[
            invoice("1", FRIO),
            invoice("2", "Frio del Norte"),
            invoice("3", NEIL),
            invoice("4", None),
        ],
    )
    assert collect_sorted_rows(suppliers.unmatched_invoices(spark, data_dir)) == [
        ("2", "Frio del Norte", FRIO, 2, "old"),
        ("3", NEIL, NEIL, 0, None),
        ("4", "", None, 0, None),
    ]
