"""Stateful stream functions on small made-up sequences, batch by batch in any order."""

import pandas as pd

from rollcall.streaming import streams

DAY = 86400


class State:
    """Holds what a state function keeps, as Spark does between batches."""

    exists, get = False, None

    def update(self, value):
        self.exists, self.get = True, value


def outages(batches, gap=DAY):
    state, found, update = State(), set(), streams._outage_state(gap)
    for beats in batches:
        for out in update(("d",), [pd.DataFrame({"t": beats})], state):
            for r in out.itertuples():
                (found.add if r.active else found.discard)((r.gap_start, r.gap_end))
                found -= {g for g in found if r.active and g[0] == r.gap_start and g[1] != r.gap_end}
    return found


def test_outages_dont_depend_on_how_late_beats_are():
    beats = [i * DAY // 2 for i in range(80)] + [60 * DAY, 60 * DAY + 5]
    want = {(79 * DAY // 2, 60 * DAY)}
    assert outages([beats]) == want
    late = beats[10]
    assert outages([[b for b in beats if b != late], [late]]) == want
    assert outages([beats[::2], beats[1::2][::-1]]) == want
    assert outages([[0, 40 * DAY], [20 * DAY]]) == {(0, 20 * DAY), (20 * DAY, 40 * DAY)}


def test_repeat_flags_survive_late_and_redelivered_scans():
    states, flags, update = {}, {}, streams._repeat_flag_state(5)
    batches = ([(1, 10), (2, 13)], [(3, 40 * DAY)], [(2, 13), (4, 40 * DAY - 2)], [(5, 11)], [(6, 41 * DAY + 1)],
               [(7, 41 * DAY - 4), (8, 41 * DAY - 5)])
    for batch in batches:
        days = {}
        for request, t in batch:
            for day in {t // DAY, (t + 5) // DAY}:
                days.setdefault(day, []).append((request, t))
        for day, rows in days.items():
            frame = pd.DataFrame(rows, columns=["request_id", "t"]).assign(person_id="p")
            for out in update((0, "student", "rfid", day), [frame], states.setdefault(day, State())):
                flags |= dict(zip(out["request_id"], out["flagged"]))
    assert flags == {1: False, 5: True, 2: True, 4: False, 3: True, 8: False, 7: True, 6: False}
    assert set(states) == {0, 39, 40, 41}


def test_repeat_flags_of_people_in_one_state_are_apart():
    state, flags, update = State(), {}, streams._repeat_flag_state(5)
    for batch in ([(1, "a", 10), (2, "b", 12), (3, "b", 20)], [(4, "a", 13), (5, "b", 18), (2, "b", 12)]):
        frame = pd.DataFrame(batch, columns=["request_id", "person_id", "t"])
        for out in update((0, "student", "rfid", 0), [frame], state):
            flags |= {r.request_id: (r.person_id, bool(r.flagged)) for r in out.itertuples()}
    assert flags == {1: ("a", False), 2: ("b", False), 3: ("b", True), 4: ("a", True), 5: ("b", False)}
