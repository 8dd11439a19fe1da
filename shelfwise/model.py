"""Declared schema of the lending library.

The twelve tables, their column types, keys, NOT NULL columns, unique columns,
allowed labels, length limits, row rules and references are declared here as
plain Python data.  Readers, checks and writes are driven by these specs, so a
rule is stated once and every operator agrees on it.

Only metadata lives here; no rows ever pass through the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Delete actions of a reference.  ``NO_ACTION`` behaves like ``RESTRICT`` for a
# bulk delete judged on its end state: a surviving referencing row blocks it.
RESTRICT = "restrict"
NO_ACTION = "no_action"
CASCADE = "cascade"
SET_NULL = "set_null"


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    required: bool = False
    length: int | None = None          # maximum length in characters
    enum: tuple[str, ...] | None = None  # allowed labels, declared spelling
    default: object = None             # literal default, or CURRENT_TIMESTAMP
    comment: str = ""


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str
    on_delete: str = NO_ACTION
    on_update: str = NO_ACTION


@dataclass(frozen=True)
class Check:
    """A row rule.  ``expr`` is a Spark SQL boolean; NULL (unknown) passes."""

    name: str
    column: str
    expr: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Column, ...]
    key: tuple[str, ...]
    unique: tuple[str, ...] = ()          # exact comparison, NULLs never collide
    unique_ci: tuple[str, ...] = ()       # case/accent/trailing-space insensitive
    foreign_keys: tuple[ForeignKey, ...] = ()
    checks: tuple[Check, ...] = ()
    json_columns: tuple[str, ...] = ()
    comment: str = ""

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(f"{self.name} has no column {name}")

    @property
    def required(self) -> list[str]:
        names = [c.name for c in self.columns if c.required]
        return names + [k for k in self.key if k not in names]

    @property
    def enums(self) -> dict[str, tuple[str, ...]]:
        return {c.name: c.enum for c in self.columns if c.enum}

    @property
    def lengths(self) -> dict[str, int]:
        return {c.name: c.length for c in self.columns if c.length}

    def struct(self) -> T.StructType:
        """Spark schema; every field nullable, because raw data breaks rules."""
        return T.StructType(
            [T.StructField(c.name, c.dtype, True, {"comment": c.comment} if c.comment else {})
             for c in self.columns]
        )


CURRENT_TIMESTAMP = "CURRENT_TIMESTAMP"

L = T.LongType()
I = T.IntegerType()
S = T.StringType()
D = T.DateType()
TS = T.TimestampType()
MONEY = T.DecimalType(10, 2)

# Allowed labels of the enumerated columns, in declared order.
STAFF_ROLES = ("librarian", "assistant", "manager", "admin")
STAFF_STATUSES = ("active", "inactive")
MEMBERSHIP_TYPES = ("regular", "student", "senior", "premium")
MEMBER_STATUSES = ("active", "suspended", "expired")
AUTHOR_ROLES = ("primary", "co-author", "editor", "translator")
LOAN_STATUSES = ("active", "returned", "overdue", "lost")
RESERVATION_STATUSES = ("active", "fulfilled", "cancelled", "expired")
FINE_STATUSES = ("unpaid", "paid", "waived")
TRANSACTION_TYPES = ("loan", "return", "renewal", "reservation", "fine_payment")
PAYMENT_METHODS = ("cash", "card", "online")


CATEGORIES = TableSpec(
    "categories",
    (
        Column("category_id", L, True, comment="Category key"),
        Column("category_name", S, True, length=100, comment="Display name, unique ignoring case and accents"),
        Column("description", S, comment="Free text"),
        Column("parent_category_id", L, comment="Parent category; NULL for a root"),
    ),
    key=("category_id",),
    unique_ci=("category_name",),
    foreign_keys=(ForeignKey("parent_category_id", "categories", "category_id"),),
    comment="Subject hierarchy as an adjacency list",
)

STAFF = TableSpec(
    "staff",
    (
        Column("staff_id", L, True, comment="Staff key"),
        Column("employee_id", S, True, length=20, comment="Employee number"),
        Column("first_name", S, True, length=50),
        Column("last_name", S, True, length=50),
        Column("email", S, True, length=100),
        Column("role", S, True, enum=STAFF_ROLES),
        Column("hire_date", D, True),
        Column("status", S, enum=STAFF_STATUSES, default="active"),
        Column("created_at", TS, default=CURRENT_TIMESTAMP),
    ),
    key=("staff_id",),
    unique=("employee_id",),
    unique_ci=("email",),
    comment="Library staff",
)

MEMBERS = TableSpec(
    "members",
    (
        Column("member_id", L, True, comment="Member key"),
        Column("first_name", S, True, length=50),
        Column("last_name", S, True, length=50),
        Column("email", S, True, length=100, comment="Contact e-mail, unique ignoring case and accents"),
        Column("phone", S, length=20),
        Column("address", S),
        Column("registration_date", D, True),
        Column("membership_type", S, enum=MEMBERSHIP_TYPES, default="regular"),
        Column("status", S, enum=MEMBER_STATUSES, default="active"),
        Column("created_at", TS, default=CURRENT_TIMESTAMP),
        Column("updated_at", TS, default=CURRENT_TIMESTAMP, comment="Restamped when a value changes"),
    ),
    key=("member_id",),
    unique_ci=("email",),
    comment="Registered borrowers",
)

AUTHORS = TableSpec(
    "authors",
    (
        Column("author_id", L, True, comment="Author key"),
        Column("first_name", S, True, length=50),
        Column("last_name", S, True, length=50),
        Column("birth_date", D),
        Column("nationality", S, length=50),
        Column("biography", S),
        Column("created_at", TS, default=CURRENT_TIMESTAMP),
    ),
    key=("author_id",),
    comment="People credited on books",
)

BOOKS = TableSpec(
    "books",
    (
        Column("book_id", L, True, comment="Title key"),
        Column("isbn", S, length=13),
        Column("title", S, True, length=200),
        Column("subtitle", S, length=200),
        Column("publication_date", D),
        Column("publisher", S, length=100),
        Column("pages", I),
        Column("language", S, length=50, default="Japanese"),
        Column("category_id", L, comment="Subject category"),
        Column("description", S),
        Column("location_shelf", S, length=20),
        Column("total_copies", I, default=1),
        Column("available_copies", I, default=1, comment="Copies on the shelf"),
        Column("created_at", TS, default=CURRENT_TIMESTAMP),
        Column("updated_at", TS, default=CURRENT_TIMESTAMP),
    ),
    key=("book_id",),
    unique=("isbn",),
    foreign_keys=(ForeignKey("category_id", "categories", "category_id", on_update=CASCADE),),
    checks=(Check("check:available_copies", "available_copies", "available_copies >= 0"),),
    comment="Catalogue titles with copy counters",
)

BOOK_AUTHORS = TableSpec(
    "book_authors",
    (
        Column("book_id", L, True),
        Column("author_id", L, True),
        Column("author_role", S, enum=AUTHOR_ROLES, default="primary"),
    ),
    key=("book_id", "author_id"),
    foreign_keys=(
        ForeignKey("book_id", "books", "book_id", on_delete=CASCADE),
        ForeignKey("author_id", "authors", "author_id", on_delete=CASCADE),
    ),
    comment="Credits: which author worked on which book, in which role",
)

COPIES = TableSpec(
    "copies",
    (
        Column("copy_id", L, True, comment="Physical copy key"),
        Column("book_id", L, True),
        Column("barcode", S),
        Column("status", S),
        Column("acquired_date", D),
    ),
    key=("copy_id",),
    foreign_keys=(ForeignKey("book_id", "books", "book_id"),),
    comment="Physical copies",
)

LOANS = TableSpec(
    "loans",
    (
        Column("loan_id", L, True, comment="Loan key"),
        Column("member_id", L, True),
        Column("book_id", L, True),
        Column("copy_id", L),
        Column("loan_date", D, True),
        Column("due_date", D, True),
        Column("return_date", D, comment="NULL while the loan is open"),
        Column("renewal_count", I, default=0),
        Column("status", S, enum=LOAN_STATUSES, default="active"),
        Column("notes", S),
        Column("created_at", TS, default=CURRENT_TIMESTAMP),
    ),
    key=("loan_id",),
    foreign_keys=(
        ForeignKey("member_id", "members", "member_id"),
        ForeignKey("book_id", "books", "book_id"),
        ForeignKey("copy_id", "copies", "copy_id"),
    ),
    checks=(Check("check:open_loan_renewals", "renewal_count",
                  "return_date IS NOT NULL OR renewal_count >= 0"),),
    comment="Loans of books to members",
)

RESERVATIONS = TableSpec(
    "reservations",
    (
        Column("reservation_id", L, True, comment="Hold key"),
        Column("member_id", L, True),
        Column("book_id", L, True),
        Column("copy_id", L, comment="Named copy, optional"),
        Column("reservation_date", TS, default=CURRENT_TIMESTAMP),
        Column("expiry_date", D, True),
        Column("status", S, enum=RESERVATION_STATUSES, default="active"),
        Column("priority_order", I),
    ),
    key=("reservation_id",),
    foreign_keys=(
        ForeignKey("member_id", "members", "member_id"),
        ForeignKey("book_id", "books", "book_id"),
        ForeignKey("copy_id", "copies", "copy_id", on_delete=CASCADE),
    ),
    comment="Holds placed by members",
)

FINES = TableSpec(
    "fines",
    (
        Column("fine_id", L, True, comment="Fine key"),
        Column("member_id", L, True),
        Column("loan_id", L),
        Column("amount", MONEY, True),
        Column("reason", S, True, length=100),
        Column("fine_date", D, True),
        Column("paid_date", D),
        Column("status", S, enum=FINE_STATUSES, default="unpaid"),
    ),
    key=("fine_id",),
    foreign_keys=(
        ForeignKey("member_id", "members", "member_id"),
        ForeignKey("loan_id", "loans", "loan_id"),
    ),
    checks=(Check("check:fine_amount", "amount", "amount > 0"),),
    comment="Fines charged to members",
)

PAYMENTS = TableSpec(
    "payments",
    (
        Column("payment_id", L, True, comment="Payment key"),
        Column("member_id", L, True),
        Column("fine_id", L, comment="Fine paid; cleared when the fine is deleted"),
        Column("amount_cents", I, True),
        Column("method", S),
        Column("received_at", TS, True),
        Column("received_by", L),
    ),
    key=("payment_id",),
    foreign_keys=(
        ForeignKey("member_id", "members", "member_id"),
        ForeignKey("fine_id", "fines", "fine_id", on_delete=SET_NULL),
        ForeignKey("received_by", "staff", "staff_id"),
    ),
    checks=(
        Check("check:payment_amount", "amount_cents", "amount_cents > 0"),
        Check("check:payment_method", "method", "method IN ('cash', 'card', 'online')"),
    ),
    comment="Payments received against fines",
)

TRANSACTION_LOG = TableSpec(
    "transaction_log",
    (
        Column("log_id", L, True, comment="Log entry key"),
        Column("transaction_type", S, True, enum=TRANSACTION_TYPES),
        Column("member_id", L),
        Column("book_id", L),
        Column("staff_id", L),
        Column("transaction_date", TS, default=CURRENT_TIMESTAMP),
        Column("details", S, comment="JSON object"),
    ),
    key=("log_id",),
    foreign_keys=(
        ForeignKey("member_id", "members", "member_id"),
        ForeignKey("book_id", "books", "book_id"),
        ForeignKey("staff_id", "staff", "staff_id"),
    ),
    json_columns=("details",),
    comment="Append-only transaction log",
)

# Parents before children.
TABLES: dict[str, TableSpec] = {
    s.name: s
    for s in (
        CATEGORIES, STAFF, MEMBERS, AUTHORS, BOOKS, BOOK_AUTHORS, COPIES,
        LOANS, RESERVATIONS, FINES, PAYMENTS, TRANSACTION_LOG,
    )
}

TABLE_NAMES = list(TABLES)


def spec(name: str) -> TableSpec:
    return TABLES[name]


def references_to(parent: str) -> list[tuple[str, ForeignKey]]:
    """All (child table, foreign key) pairs that point at ``parent``."""
    return [(t.name, fk) for t in TABLES.values() for fk in t.foreign_keys if fk.parent == parent]


def load_order(tables: dict[str, TableSpec] = TABLES) -> dict[str, int]:
    """1 for a table referencing no other table, else 1 + max over its parents."""
    order: dict[str, int] = {}

    def level(name: str, seen: tuple[str, ...] = ()) -> int:
        if name in order:
            return order[name]
        parents = {fk.parent for fk in tables[name].foreign_keys if fk.parent != name}
        if name in seen:
            raise ValueError(f"reference cycle through {name}")
        lv = 1 + max((level(p, seen + (name,)) for p in parents), default=0)
        order[name] = lv
        return lv

    for n in tables:
        level(n)
    return order
