"""Bout cleaning, keys, mirroring and form features on made-up bouts."""

from cornerman.plans import bouts

from helpers import bout, history_rows


def test_fight_keys_follow_the_stored_order(spark):
    rows = [
        bout("b1", "February 01, 2020", "X", "Y", batch=1, card=0, pos=0),
        bout("b2", "February 01, 2020", "X", "Z", batch=1, card=0, pos=1),
        bout("b3", "January 01, 2020", "X", "Q", batch=0, card=5, pos=0),
        bout("b4", "TBD", "P", "Q", batch=0, card=0, pos=0),
        bout("b5", None, "P", "R", batch=2, card=0, pos=0),
    ]
    keys = {r["fights"]: r["fight_pk"] for r in bouts.fight_keys(history_rows(spark, rows)).collect()}
    # Null dates first (batch order), then by date; on one date the bout
    # listed earlier on the card page gets the higher key.
    assert keys == {"b4": 1, "b5": 2, "b3": 3, "b2": 4, "b1": 5}


def test_participants_mirror_and_ratios(spark):
    r = bout(
        "b1", "April 08, 2023", "Ana", "Bo",
        fighter_1_kd=1, fighter_2_kd=0,
        fighter_1_sig_strike_landed=10, fighter_1_sig_strike_attempts=20,
        fighter_1_strike_landed=30, fighter_1_strike_attempts=40,
        fighter_2_sig_strike_landed=0, fighter_2_sig_strike_attempts=0,
        fighter_2_strike_landed=0, fighter_2_strike_attempts=0,
        fighter_1_td_landed=1, fighter_1_td_attempts=2,
        fighter_2_td_landed=0, fighter_2_td_attempts=3,
    )
    p = bouts.participant_table(bouts.clean_bouts(history_rows(spark, [r])))
    assert p.columns == bouts.PARTICIPANT_COLUMNS
    got = {row["side"]: row for row in p.collect()}
    a, b = got[1], got[2]
    assert a["strike_percent"] == 0.75 and a["sig_reg_mixture"] == 0.5
    assert a["sig_reg_percent"] == 40 / 60
    assert b["strike_percent"] is None and b["sig_reg_percent"] is None
    assert b["sig_strike_percent"] == 0.0
    # Each side's received figures are the other side's landed figures.
    assert a["kds_received"] == b["kd"] and b["kds_received"] == a["kd"]
    assert a["sig_strikes_received"] == b["sig_strike_landed"]
    assert b["strikes_received"] == a["strike_landed"]
    assert a["tds_defended"] == 3 and b["tds_defended"] == 1
    assert a["res"] == "W" and b["res"] == "L"


def _one_fighter(spark, values):
    rows = []
    for i, v in enumerate(values):
        rows.append(
            bout(f"b{i}", f"January {i + 1:02d}, 2020", "Solo", f"Opp{i}", pos=0, card=i,
                 fighter_1_kd=v)
        )
    return bouts.participant_table(bouts.clean_bouts(history_rows(spark, rows)))


def test_bout_duration(spark):
    rows = [
        bout("a", "January 01, 2020", "A", "B", time="4:20", round_finished=2),
        bout("b", "January 01, 2020", "A", "B", time="04:20:00", round_finished=3, card=1),
        bout("c", "January 01, 2020", "A", "B", time_format="No Time Limit", round_finished=1, card=2),
        bout("d", "January 01, 2020", "A", "B", time_format="No Time Limit", round_finished=2, card=3),
        bout("e", "January 01, 2020", "A", "B", time=None, card=4),
    ]
    got = {r["fights"]: r["elapsed_seconds"] for r in bouts.bout_duration(history_rows(spark, rows)).collect()}
    assert got == {"a": 560, "b": 860, "c": 260, "d": None, "e": None}
