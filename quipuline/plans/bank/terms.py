"""Status values and message constants, exactly as stored in the bank tables."""

# Operation types of a transaction log leg.
DEBIT = "DEBITO"
CREDIT = "CREDITO"

# Transaction log leg states. The last two are terminal.
LEG_PREPARED = "PREPARED"
LEG_COMMITTED = "COMMITTED"
LEG_ABORTED = "ABORTED"

# Control row states. The last two are terminal.
PREPARING = "PREPARANDO"
CONFIRMED = "CONFIRMADA"
ABORTED = "ABORTADA"

# Coordinator decisions based on vote totals, and response messages for the caller.
REQUIRED_VOTES = 2
PROCEED_TO_COMMIT = "TODOS VOTARON COMMIT - PROCEDER A COMMIT"
PROCEED_TO_ABORT = "HAY VOTOS ABORT - PROCEDER A ABORT"
AWAITING_VOTES = "ESPERANDO VOTOS"
SETTLED_MESSAGE = "Transferencia exitosa"
ABORTED_MESSAGE = "Transferencia abortada - Verificar logs"

# Outcomes of a transfer request.
COMPLETED = "COMPLETADO"
CANCELLED = "CANCELADA"
INVALID_AMOUNT = "MONTO_INVALIDO"
UNKNOWN_ORIGIN = "ORIGEN_DESCONOCIDO"
UNKNOWN_DESTINATION = "DESTINO_DESCONOCIDO"
ACCOUNT_NOT_FOUND = "CUENTA_NO_ENCONTRADA"
INSUFFICIENT_FUNDS = "SALDO_INSUFICIENTE"

# Operation type and description of a transfer's journal entry.
TRANSFER = "TRANSFERENCIA"
TRANSFER_DESCRIPTION = "Transferencia entre cuentas"

# Saga states. The last three are terminal.
SAGA_COMPENSATING = "COMPENSANDO"
SAGA_COMPLETED = "COMPLETADA"
SAGA_FAILED = "FALLIDA"
SAGA_COMPENSATED = "COMPENSADA"

# Saga step numbers and step states.
RESERVE_STEP, CREDIT_STEP, DEBIT_STEP = 1, 2, 3
STEP_PENDING = "PENDIENTE"
STEP_EXECUTED = "EJECUTADO"
STEP_FAILED = "FALLIDO"
STEP_COMPENSATED = "COMPENSADO"

# Compensation messages for a released reservation and a reversed credit.
FUNDS_RELEASED = "Fondos desbloqueados"
CREDIT_REVERSED = "Crédito revertido en destino"

# Saga event types, and event descriptions for completed steps and released reservations.
EVENT_DONE = "PASO COMPLETADO"
EVENT_FAILED = "PASO_FALLIDO"
EVENT_COMPENSATED = "COMPENSACION_EJECUTADA"
STEP_EVENTS = {
    1: "Paso 1: Fondos bloqueados",
    2: "Paso 2: Fondos acreditados en destino",
    3: "Paso 3: Débito confirmado",
}
RELEASE_EVENT = f"Compensación Paso 1: {FUNDS_RELEASED}"
