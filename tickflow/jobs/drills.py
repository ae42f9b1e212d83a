"""Fault injection for verifying that a job recovers on retry."""

from __future__ import annotations

from tickflow.sources.store import ServingStore, ServingTable


class InjectedFailure(ConnectionError):
    """A simulated connection failure."""


class FailOnceStore:
    """A serving store wrapper that raises on the first access to the given table."""

    def __init__(self, store: ServingStore, table: str):
        self._store = store
        self._unreachable: str | None = table

    def create(self) -> FailOnceStore:
        self._store.create()
        return self

    def promote(self, name: str) -> None:
        self._store.promote(name)

    def __getitem__(self, name: str) -> ServingTable:
        if name == self._unreachable:
            self._unreachable = None
            raise InjectedFailure(f"the table {name} is unreachable")
        return self._store[name]
