"""Every job that SQL can state is compared with its DuckDB statement over
the raw sample tables: the repeat-prone odd sample and sf0.01."""

from __future__ import annotations

import pytest

from chatlens.operators import approx, conversations
from chatlens.plans import tables
from tests.conftest import same_rows


def test_load_round_trip(odd, tmp_path):
    t, con = odd
    back = tables.load_chat_messages(t.message, str(tmp_path / "m"))
    assert same_rows([tuple(r) for r in back.collect()], con.execute(tables.LOAD_CHAT_MESSAGES_SQL).fetchall())
    again = tables.load_chat_messages(t.message, str(tmp_path / "m"))
    assert again.count() == t.message.count()
    appended = tables.load_chat_messages(t.message, str(tmp_path / "m"), mode="append")
    assert appended.count() == 2 * t.message.count()
