"""Which stored results are current, in one small file that replaces the one before it at once.

Every flow and business date has two slots for its results. A run writes into the slot that isn't
current, detail and control totals alike, and then publishes a new list of current slots. Readers
go by the latest list, so they see the old results or the new ones and never a mixture, also when a
run stops half-way. What a stopped run left behind is overwritten by the next one.

The list can also say what results were made from, so that a later run finds those that are stale.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import Column, SparkSession, functions as F

from cuadra.schemas import DATE, FLOW
from cuadra.sinks.files import file_system, move_file, write_text

SLOT = "slot"
SLOTS = ("a", "b")
#: Lists are numbered; the highest number counts.
NAME = re.compile(r"current-([0-9]{9})\.json")

Place = tuple[str, date]


class CurrentSlots:
    """The latest list in a folder, as read when this object is made."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        _, _, path, fs = file_system(spark, self.folder)
        names = [f.getPath().getName() for f in fs.listStatus(path)] if fs.exists(path) else []
        self.number = max((int(m[1]) for m in map(NAME.fullmatch, names) if m), default=0)
        self.slots: dict[Place, str] = {}
        self.sources: dict[Place, str] = {}
        if self.number:
            [row] = spark.read.text(self._path(self.number), wholetext=True).collect()
            for flow, day, slot, sources in json.loads(row["value"]):
                place = (flow, date.fromisoformat(day))
                if slot:
                    self.slots[place] = slot
                if sources:
                    self.sources[place] = sources

    def _path(self, number: int) -> str:
        return f"{self.folder}/current-{number:09d}.json"

    def next_slot(self, place: Place) -> str:
        """The slot that new results of a flow and date go to."""
        return SLOTS[self.slots.get(place) == SLOTS[0]]

    def next_slot_of_row(self) -> Column:
        """The same for each row's flow and date."""
        first = [_key(place) for place, slot in self.slots.items() if slot == SLOTS[0]]
        return F.when(_row_key().isin(first), SLOTS[1]).otherwise(SLOTS[0])

    def is_current(self) -> Column:
        """Whether a row's slot is the current one; it depends on partition columns only, so it prunes the scan."""
        listed = [[_key(place) for place, slot in self.slots.items() if slot == name] for name in SLOTS]
        return ((F.col(SLOT) == SLOTS[0]) & _row_key().isin(listed[0])) | ((F.col(SLOT) == SLOTS[1]) & _row_key().isin(listed[1]))

    def publish(self, written: Iterable[Place], emptied: Iterable[Place], sources: Mapping[Place, str] | None = None) -> None:
        """Make the next slots of `written` current and drop the results of `emptied`.

        Fails if another run has published since this list was read. `sources` tells what they were made from.
        """
        written, emptied = set(written), set(emptied)
        slots = {place: slot for place, slot in self.slots.items() if place not in emptied} | {place: self.next_slot(place) for place in written}
        made_from = {place: text for place, text in self.sources.items() if place not in written | emptied}
        made_from |= {place: text for place, text in (sources or {}).items() if place in written | emptied}
        text = json.dumps([[flow, day.isoformat(), slots.get((flow, day)), made_from.get((flow, day))] for flow, day in sorted(slots.keys() | made_from.keys())])
        draft = f"{self.folder}/draft-{uuid.uuid4().hex}"
        write_text(self.spark, draft, text)
        move_file(self.spark, draft, self._path(self.number + 1), overwrite=False)


def _key(place: Place) -> str:
    return f"{place[0]}/{place[1].isoformat()}"


def _row_key() -> Column:
    return F.concat_ws("/", F.col(FLOW), F.col(DATE).cast("string"))
