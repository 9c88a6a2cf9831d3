"""Independent DuckDB reference queries for the quality checks and profiles."""

from quipuline.sources.schemas import COLUMNS

MISSING_VALUES = """
SELECT 'clientes' AS tabla, cliente_id AS clave, 'nombre' AS columna FROM clientes WHERE nombre IS NULL
UNION SELECT 'clientes', cliente_id, 'email' FROM clientes WHERE email IS NULL
UNION SELECT 'productos', producto_id, 'nombre_producto' FROM productos WHERE nombre_producto IS NULL
UNION SELECT 'productos', producto_id, 'precio' FROM productos WHERE precio IS NULL
UNION SELECT 'productos', producto_id, 'stock' FROM productos WHERE stock IS NULL
UNION SELECT 'detalle_pedidos', detalle_id, 'cantidad' FROM detalle_pedidos WHERE cantidad IS NULL
UNION SELECT 'detalle_pedidos', detalle_id, 'precio_unitario' FROM detalle_pedidos WHERE precio_unitario IS NULL
UNION SELECT 'solicitudes', seq, 'monto' FROM solicitudes WHERE monto IS NULL
"""

RULE_VIOLATIONS = """
SELECT 'saldo_positivo' AS regla, numero_cuenta AS clave, saldo AS valor FROM cuentas WHERE saldo < 0
UNION SELECT 'stock_no_negativo', producto_id::VARCHAR, stock FROM productos WHERE stock < 0
UNION SELECT 'monto_positivo', seq::VARCHAR, monto FROM solicitudes WHERE monto <= 0
"""

DUPLICATE_KEYS = """
SELECT *, count(*) AS filas FROM (
    SELECT 'clientes' AS tabla, email AS clave_1, NULL::VARCHAR AS clave_2 FROM clientes
    UNION ALL SELECT 'cuentas', id::VARCHAR, NULL FROM cuentas
    UNION ALL SELECT 'solicitudes', seq::VARCHAR, NULL FROM solicitudes
    UNION ALL SELECT 'transacciones_log', transaccion_id, tipo_operacion FROM transacciones_log
              WHERE tipo_operacion IS NOT NULL
    UNION ALL SELECT 'saga_pasos', orden_id, numero_paso::VARCHAR FROM saga_pasos WHERE numero_paso IS NOT NULL
) WHERE clave_1 IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""

ORPHANS = """
FROM (
    SELECT 'pedidos.cliente_id' AS regla, NULL::VARCHAR AS sucursal, pedido_id AS clave, cliente_id::VARCHAR AS valor
    FROM pedidos ANTI JOIN clientes USING (cliente_id)
    UNION ALL SELECT 'detalle_pedidos.pedido_id', NULL, detalle_id, pedido_id::VARCHAR
    FROM detalle_pedidos ANTI JOIN pedidos USING (pedido_id)
    UNION ALL SELECT 'detalle_pedidos.producto_id', NULL, detalle_id, producto_id::VARCHAR
    FROM detalle_pedidos ANTI JOIN productos USING (producto_id)
    UNION ALL SELECT 'saga_pasos.orden_id', NULL, id, orden_id FROM saga_pasos ANTI JOIN saga_ordenes USING (orden_id)
    UNION ALL SELECT 'transacciones_log.cuenta_id', l.sucursal, l.id, cuenta_id::VARCHAR
    FROM transacciones_log l ANTI JOIN cuentas c ON c.sucursal = l.sucursal AND c.id = l.cuenta_id
) WHERE valor IS NOT NULL
"""

OVERSIZED_VALUES = """
FROM (
    SELECT 'clientes' AS tabla, cliente_id AS clave, 'nombre' AS columna, length(nombre) AS ancho, 100 AS limite
    FROM clientes
    UNION SELECT 'clientes', cliente_id, 'email', length(email), 100 FROM clientes
    UNION SELECT 'clientes', cliente_id, 'ciudad', length(ciudad), 50 FROM clientes
    UNION SELECT 'productos', producto_id, 'nombre_producto', length(nombre_producto), 100 FROM productos
    UNION SELECT 'productos', producto_id, 'categoria', length(categoria), 50 FROM productos
    UNION SELECT 'pedidos', pedido_id, 'estado', length(estado), 20 FROM pedidos
    UNION SELECT 'solicitudes', seq, 'cuenta_origen', length(cuenta_origen), 20 FROM solicitudes
    UNION SELECT 'solicitudes', seq, 'cuenta_destino', length(cuenta_destino), 20 FROM solicitudes
    UNION SELECT 'solicitudes', seq, 'monto', length(abs(monto)::VARCHAR) - 3, 10 FROM solicitudes
) WHERE ancho > limite
"""

TABLE_COUNTS = "\nUNION ALL ".join(
    f"SELECT '{t}' AS tabla, count(*) AS registros FROM {t}" for t in COLUMNS
)

COLUMN_PROFILES = "\nUNION ALL ".join(
    f"""SELECT '{table}' AS tabla, '{column}' AS columna, count(*) AS filas, count(*) - count({column}) AS nulos,
    count(DISTINCT {column}) AS distintos, min({column})::VARCHAR AS minimo, max({column})::VARCHAR AS maximo
    FROM {table}"""
    for table in ("clientes", "productos", "pedidos", "detalle_pedidos")
    for column in COLUMNS[table]
)

DUPLICATE_CUSTOMERS = """
SELECT email, cliente_id, min(cliente_id) OVER person AS id_principal, count(*) OVER person AS num_ids
FROM (SELECT lower(trim(email, ' ')) AS email, cliente_id FROM clientes) WHERE email <> ''
WINDOW person AS (PARTITION BY email) QUALIFY num_ids > 1
"""

DUPLICATE_SALES = """
SELECT id, lag(id) OVER alike AS repite_a, fecha_venta, total FROM ventas WHERE created_at IS NOT NULL
WINDOW alike AS (
    PARTITION BY fecha_venta, cliente_id, producto_id, cantidad, precio_unitario, total, sucursal_id, vendedor_id
    ORDER BY created_at, id
)
QUALIFY created_at <= lag(created_at) OVER alike + INTERVAL 10 SECOND
"""

MISTYPED_TRANSACTIONS = """
WITH lone AS (FROM transacciones_log QUALIFY count(*) OVER (PARTITION BY transaccion_id) = 1)
SELECT d.transaccion_id AS transaccion_debito, c.transaccion_id AS transaccion_credito, monto
FROM lone d JOIN lone c USING (monto)
WHERE d.tipo_operacion = 'DEBITO' AND c.tipo_operacion = 'CREDITO'
  AND abs(epoch_us(d.timestamp_inicio) - epoch_us(c.timestamp_inicio)) <= 60000000
  AND levenshtein(d.transaccion_id, c.transaccion_id) = 1
QUALIFY count(*) OVER (PARTITION BY d.transaccion_id) + count(*) OVER (PARTITION BY c.transaccion_id) = 2
"""
