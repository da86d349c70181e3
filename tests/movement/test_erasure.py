"""Tests for the size check that lets erasure broadcast the user list instead of shuffling events."""

from tests.movement.conftest import ID_BYTES
from tillhouse.operators import joins


def test_broadcast_size_check_accounts_for_key_length(wide_batch, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", ID_BYTES)
    assert joins.fits_broadcast(wide_batch["events"].select("doc_seq"))
    assert not joins.fits_broadcast(wide_batch["events"].select("event_id"))
