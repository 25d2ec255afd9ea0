"""Tests for fuzzy name matching against a brute-force comparison. All names are fictional."""

import random

from tests.support import (
    csv_line,
    edit_distance,
    make_export,
    make_traveler,
    rows,
    values,
)
from tourledger import Store
from tourledger.plans.exports.names import (
    NAMES_TO_REVIEW,
    match_free_text_travelers,
    suggest_name_corrections,
)


def test_suggests_nearest_stored_name_by_edit_distance(spark, store_of):
    rng = random.Random(6)

    def make_word():
        return "".join(rng.choices("abÁá", k=rng.randrange(1, 7)))

    def make_client_name():
        return (
            rng.choice(["", "\xa0"])
            + make_word()
            + rng.choice(["", " Management", " Management "])
        )

    clients = [make_client_name() for _ in range(900)]
    travelers = [(make_word(), make_word()) for _ in range(100)]
    stored_names = {
        "client": clients,
        "traveler": [f"{last}/{first}".upper() for first, last in travelers],
    }
    lines = [
        (make_client_name(), f"{make_word()}/{make_word()}") for _ in range(80)
    ] + [(" ", "x" * 500)]
    input_names = {
        pair for line in lines for pair in zip(stored_names, line, strict=True)
    }

    expected = []
    for entity, text in sorted(
        pair for pair in input_names if pair[1] not in stored_names[pair[0]]
    ):
        distances = [
            edit_distance(text.strip().upper(), name.strip().upper())
            for name in stored_names[entity]
        ]
        min_distance = min(distances)
        nearest_ids = [
            key for key, distance in enumerate(distances, 1) if distance == min_distance
        ]
        if min_distance <= 2:
            expected.append(
                (
                    entity,
                    text,
                    nearest_ids[-1],
                    stored_names[entity][nearest_ids[-1] - 1],
                    min_distance,
                    len(nearest_ids),
                )
            )

    source = store_of(
        client_accounts=[{"client_name": name} for name in clients],
        travelers=[make_traveler(*name) for name in travelers],
        export_records=make_export("air", "Client,Traveler", *map(csv_line, lines)),
    )
    assert rows(suggest_name_corrections(spark, source)) == expected


def test_suggestions_never_broadcast_names(spark, store_of, broadcast_keys):
    source = store_of(
        client_accounts=[{"client_name": "Owls"}],
        travelers=[make_traveler("Ana", "Fam")],
        export_records=make_export("air", "Client,Traveler", "Owl,FAN/ANNA"),
    )
    suggestions_df = suggest_name_corrections(spark, source)
    assert broadcast_keys(suggestions_df) <= {"header_line", "signature"}
    assert rows(suggestions_df) == [
        ("client", "Owl", 1, "Owls", 1, 1),
        ("traveler", "FAN/ANNA", 1, "FAM/ANA", 2, 1),
    ]


def test_ambiguous_and_unmatched_free_text_names_are_saved_for_review(
    spark, store_of, output
):
    lines = ['Owls,"fam,  ana"', "Owls,Bo Li", "Owls,Ána Fam", "Nobody,Ana Fam"]
    source = store_of(
        client_accounts=[{"client_name": "Owls"}],
        travelers=[
            make_traveler("Ana", "Fam"),
            make_traveler("Bo", "Li"),
            make_traveler("Li", "Bo"),
            make_traveler("Ana", "Fam", 2),
        ],
        export_records=make_export("other", "Clients,NAME", *lines),
    )
    matches_df = match_free_text_travelers(spark, source, output=output)
    assert rows(matches_df, "source_id", "match_status", "traveler_id") == [
        (1, "matched", 1),
        (2, "ambiguous", None),
        (3, "unmatched", None),
        (4, "unmatched", None),
    ]
    assert values(Store(spark, output)[NAMES_TO_REVIEW], "source_id") == [2, 3, 4]
