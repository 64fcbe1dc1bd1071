"""Column expressions shared by the operators. All are built-in Spark functions,
so they stay inside whole-stage code generation."""

from rebuy.functions.expressions import (
    SERVICE_CODES,
    is_cancel,
    is_service,
    ntz,
    whole_days,
    micros_between,
)
