"""Load, link and analyse a patent register with Apache Spark."""

from patentloom.register import BuiltRegister, Register, StoredRegister, open_register
from patentloom.session import build_session
from patentloom.sources.extracts import Extracts
from patentloom.sources.store import TableStore

__all__ = [
    "BuiltRegister",
    "Extracts",
    "Register",
    "StoredRegister",
    "TableStore",
    "build_session",
    "open_register",
]
