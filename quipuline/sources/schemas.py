"""Explicit schemas for the retail and banking tables. Schemas are never inferred from files."""

# Column names and types of each table, in storage order.
COLUMNS = {
    "clientes": {
        "cliente_id": "bigint",
        "nombre": "string",
        "email": "string",
        "ciudad": "string",
        "fecha_registro": "date",
        "activo": "boolean",
    },
    "clientes_entrada": {
        "entrada_id": "bigint",
        "ts": "timestamp_ntz",
        "operacion": "string",
        "cliente_id": "bigint",
        "datos": "string",
    },
    "productos": {
        "producto_id": "bigint",
        "nombre_producto": "string",
        "categoria": "string",
        "precio": "decimal(10,2)",
        "stock": "int",
    },
    "pedidos": {
        "pedido_id": "bigint",
        "cliente_id": "bigint",
        "fecha_pedido": "date",
        "total": "decimal(10,2)",
        "estado": "string",
    },
    "detalle_pedidos": {
        "detalle_id": "bigint",
        "pedido_id": "bigint",
        "producto_id": "bigint",
        "cantidad": "int",
        "precio_unitario": "decimal(10,2)",
    },
    "ventas": {
        "id": "bigint",
        "fecha_venta": "date",
        "cliente_id": "bigint",
        "producto_id": "bigint",
        "cantidad": "int",
        "precio_unitario": "decimal(18,2)",
        "total": "decimal(12,2)",
        "sucursal_id": "bigint",
        "vendedor_id": "bigint",
        "created_at": "timestamp_ntz",
    },
    "cuentas": {
        "numero_cuenta": "string",
        "sucursal": "string",
        "id": "bigint",
        "titular": "string",
        "saldo": "decimal(15,2)",
        "fecha_creacion": "timestamp_ntz",
        "ultima_modificacion": "timestamp_ntz",
        "version": "int",
    },
    "solicitudes": {
        "seq": "bigint",
        "ts": "timestamp_ntz",
        "cuenta_origen": "string",
        "cuenta_destino": "string",
        "monto": "decimal(15,2)",
        "db_destino": "string",
        "cancelada": "boolean",
    },
    "transacciones_log": {
        "id": "bigint",
        "sucursal": "string",
        "transaccion_id": "string",
        "cuenta_id": "bigint",
        "tipo_operacion": "string",
        "monto": "decimal(15,2)",
        "estado": "string",
        "timestamp_inicio": "timestamp_ntz",
        "timestamp_prepare": "timestamp_ntz",
        "timestamp_final": "timestamp_ntz",
        "descripcion": "string",
    },
    "control_2pc": {
        "transaccion_id": "string",
        "sucursal": "string",
        "estado_global": "string",
        "participantes": "array<string>",
        "votos_commit": "int",
        "votos_abort": "int",
        "timestamp_inicio": "timestamp_ntz",
        "timestamp_decision": "timestamp_ntz",
        "coordinador": "string",
    },
    "saga_ordenes": {
        "orden_id": "string",
        "tipo": "string",
        "estado": "string",
        "datos": "string",
        "paso_actual": "int",
        "timestamp_inicio": "timestamp_ntz",
        "timestamp_final": "timestamp_ntz",
    },
    "saga_pasos": {
        "id": "bigint",
        "orden_id": "string",
        "numero_paso": "int",
        "nombre_paso": "string",
        "estado": "string",
        "accion_ejecutada": "string",
        "compensacion_ejecutada": "string",
        "timestamp_ejecucion": "timestamp_ntz",
        "timestamp_compensacion": "timestamp_ntz",
        "error_mensaje": "string",
    },
}

# Maximum lengths: code points for strings, digits before the decimal point for amounts.
MAX_COLUMN_LENGTHS = {
    "clientes": {"nombre": 100, "email": 100, "ciudad": 50},
    "productos": {"nombre_producto": 100, "categoria": 50},
    "pedidos": {"estado": 20},
    "solicitudes": {"cuenta_origen": 20, "cuenta_destino": 20, "monto": 10},
}

# Foreign keys, as {child table: {parent table: {child column: parent column}}}.
FOREIGN_KEYS = {
    "pedidos": {"clientes": {"cliente_id": "cliente_id"}},
    "detalle_pedidos": {
        "pedidos": {"pedido_id": "pedido_id"},
        "productos": {"producto_id": "producto_id"},
    },
    "saga_pasos": {"saga_ordenes": {"orden_id": "orden_id"}},
    "transacciones_log": {"cuentas": {"cuenta_id": "id", "sucursal": "sucursal"}},
}


def get_column_names(table: str) -> list[str]:
    return list(COLUMNS[table])


def get_key_column(table: str) -> str:
    """Return the column that identifies the table's rows in reports."""
    return get_column_names(table)[0]


def get_schema_ddl(table: str, without: str | None = None) -> str:
    """Return the table's schema as DDL, optionally excluding one column."""
    return ", ".join(
        f"{name} {dtype}" for name, dtype in COLUMNS[table].items() if name != without
    )
