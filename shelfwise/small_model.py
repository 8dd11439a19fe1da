"""Declared schema of the small lending schema: four tables for a library
without branches, copies or fines."""

from __future__ import annotations

from shelfwise.model import CASCADE, CURRENT_TIMESTAMP, Check, Column, D, ForeignKey, I, L, S, TableSpec, TS

SMALL_LOAN_STATUSES = ("on_loan", "returned", "overdue")
SMALL_RESERVATION_STATUSES = ("pending", "ready", "cancelled", "completed")

_OWNERS = (ForeignKey("book_id", "books", "book_id", on_delete=CASCADE),
           ForeignKey("user_id", "users", "user_id", on_delete=CASCADE))

SMALL_TABLES: dict[str, TableSpec] = {s.name: s for s in (
    TableSpec("books", (
        Column("book_id", L, True), Column("title", S, True, length=255), Column("author", S, length=255),
        Column("publisher", S, length=255), Column("publication_year", I), Column("isbn", S, length=13),
        Column("genre", S, length=50), Column("total_copies", I, True, default=1),
        Column("available_copies", I, True, default=1)),
        key=("book_id",), unique=("isbn",), checks=(Check("check:available_copies", "available_copies", "available_copies >= 0"),)),
    TableSpec("users", (
        Column("user_id", L, True), Column("username", S, True, length=50), Column("password_hash", S, True, length=255),
        Column("full_name", S, True, length=100), Column("email", S, length=100), Column("phone_number", S, length=20),
        Column("address", S, length=255), Column("join_date", D, True)),
        key=("user_id",), unique_ci=("username", "email")),
    TableSpec("loans", (
        Column("loan_id", L, True), Column("book_id", L, True), Column("user_id", L, True),
        Column("loan_date", TS, True, default=CURRENT_TIMESTAMP), Column("due_date", TS, True), Column("return_date", TS),
        Column("status", S, True, enum=SMALL_LOAN_STATUSES, default="on_loan")),
        key=("loan_id",), foreign_keys=_OWNERS),
    TableSpec("reservations", (
        Column("reservation_id", L, True), Column("book_id", L, True), Column("user_id", L, True),
        Column("reservation_date", TS, True, default=CURRENT_TIMESTAMP),
        Column("status", S, True, enum=SMALL_RESERVATION_STATUSES, default="pending")),
        key=("reservation_id",), foreign_keys=_OWNERS),
)}
