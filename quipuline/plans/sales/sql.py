"""Independent DuckDB reference queries for the sales jobs' results with default parameters."""

PARTITIONED_SALES = """
SELECT id, if(year(fecha_venta) = 2025, 'ventas_particionada_2025_01', 'ventas_' || year(fecha_venta)) AS particion,
       * EXCLUDE (id)
FROM ventas WHERE fecha_venta BETWEEN DATE '2020-01-01' AND DATE '2025-01-31'
"""

_YEARLY_SALES = f"(FROM ({PARTITIONED_SALES}) WHERE year(fecha_venta) <= 2024)"

MIGRATED_SALES = (
    f"SELECT * REPLACE (row_number() OVER (ORDER BY id) AS id) FROM {_YEARLY_SALES}"
)

PARTITION_ROW_COUNTS = (
    f"SELECT particion, count(*) AS registros FROM {_YEARLY_SALES} GROUP BY particion"
)

BATCH_TOTALS = f"""
SELECT year(v.created_at)::INT AS lote, coalesce(p.particion, 'cuarentena') AS particion,
       count(*) AS registros, sum(v.total) AS total
FROM ventas v LEFT JOIN ({PARTITIONED_SALES}) p USING (id) GROUP BY ALL
"""

ADDED_MONTHS = f"""
WITH stored AS ({PARTITIONED_SALES}), asked(particion, desde, hasta, creada) AS (
    VALUES ('ventas_particionada_2025_01', DATE '2025-01-01', DATE '2025-02-01', true),
           ('ventas_particionada_2024_12', DATE '2024-12-01', DATE '2025-01-01', false)
)
SELECT asked.*, count(id) AS registros, coalesce(sum(stored.total), 0) AS total,
       (SELECT count(*) FROM stored) AS registros_tabla
FROM asked LEFT JOIN stored USING (particion) GROUP BY particion, desde, hasta, creada
"""

RETENTION_REPORT = f"""
WITH declared(particion, desde, hasta) AS (
    SELECT 'ventas_' || y, make_date(y, 1, 1), make_date(y + 1, 1, 1) FROM range(2020, 2025) t(y)
    UNION ALL SELECT 'ventas_particionada_2025_01', DATE '2025-01-01', DATE '2025-02-01'
)
SELECT declared.*, hasta <= DATE '2023-01-01' AS eliminada, count(id) AS registros_antes,
       count(id) FILTER (year(fecha_venta) >= 2023) AS registros_despues
FROM declared LEFT JOIN ({PARTITIONED_SALES}) USING (particion) GROUP BY particion, desde, hasta
"""

SALES_BETWEEN = (
    "FROM ventas WHERE fecha_venta BETWEEN DATE '2023-06-01' AND DATE '2023-08-31'"
)

SALES_PERIOD_SUMMARY = f"""
SELECT count(*) AS registros, sum(total)::DOUBLE / count(*) AS promedio,
       min(fecha_venta) AS primera_fecha, max(fecha_venta) AS ultima_fecha
FROM ({SALES_BETWEEN})
"""

BRANCH_SALES_ON_DAY = """
SELECT sucursal_id, sum(total) AS ventas_totales FROM ventas WHERE fecha_venta = DATE '2023-12-25' GROUP BY ALL
"""

RECENT_CUSTOMER_SALES = """
SELECT tabla, (row_number() OVER (PARTITION BY tabla ORDER BY fecha_venta DESC, id DESC))::INT AS posicion,
       * EXCLUDE (tabla)
FROM (SELECT 'ventas_sin_particion' AS tabla, * FROM ventas WHERE year(fecha_venta) >= 2024
      UNION ALL SELECT 'ventas_hibrida', * FROM ventas WHERE year(fecha_venta) = 2024)
WHERE cliente_id = 5000 QUALIFY posicion <= 100
"""

PRODUCT_SALES = "FROM ventas WHERE year(fecha_venta) BETWEEN 2020 AND 2024 AND producto_id IN (1, 2, 3)"

SALES_ROLLUP = """
SELECT (3 - grouping(anio) - grouping(sucursal_id) - grouping(categoria))::INT AS nivel,
       anio, sucursal_id, categoria, count(*) AS registros, sum(cantidad)::BIGINT AS unidades,
       sum(total) AS total, count(DISTINCT cliente_id) AS clientes_unicos
FROM (SELECT *, year(fecha_venta)::INT AS anio FROM ventas LEFT JOIN productos USING (producto_id))
GROUP BY ROLLUP (anio, sucursal_id, categoria) HAVING count(*) > 0
"""

RECENT_SALES_ALL_CUSTOMERS = """
SELECT cliente_id, (row_number() OVER (PARTITION BY cliente_id ORDER BY fecha_venta DESC, id DESC))::INT AS posicion,
       id, fecha_venta, producto_id, total
FROM ventas WHERE year(fecha_venta) >= 2024 QUALIFY posicion <= 100
"""

SALES_CALENDAR = """
SELECT id, date_trunc('month', fecha_venta)::DATE AS mes, last_day(fecha_venta) AS fin_de_mes,
       (DATE '2025-11-03' - fecha_venta)::INT AS dias_antiguedad,
       (created_at::DATE - fecha_venta)::INT AS dias_retraso, make_date(year(fecha_venta) + 3, 1, 1) AS caduca
FROM ventas
"""

SALE_DISCOUNTS = """
WITH cents AS (
    SELECT id, (precio_unitario::DECIMAL(30, 2) * 100)::HUGEINT AS price, (total * 100)::HUGEINT AS paid,
           cantidad * price AS listed, listed - paid AS off
    FROM ventas
)
SELECT id, listed::DECIMAL(34, 0) * 0.01 AS importe_lista, off::DECIMAL(34, 0) * 0.01 AS descuento,
       coalesce(sign(off) * sign(listed) * ((abs(off) * 20000 + abs(listed)) // nullif(2 * abs(listed), 0)), 0)
           ::DECIMAL(34, 0) * 0.01 AS porcentaje,
       floor(paid / nullif(price, 0))::BIGINT AS unidades_pagadas
FROM cents
"""

HYBRID_MAINTENANCE_REPORT = """
WITH placed AS (
    SELECT total, abs(precio_unitario) < 100000000 AS loadable, year(fecha_venta) AS y,
           if(loadable AND y BETWEEN 2020 AND 2024, 'ventas_' || y || '_base', 'cuarentena') AS old,
           CASE WHEN loadable AND fecha_venta BETWEEN '2025-01-01' AND '2025-11-30'
                     THEN strftime(fecha_venta, 'ventas_hibrida_%Y_%m')
                WHEN old = 'cuarentena' OR y >= 2023 THEN old END AS new
    FROM ventas
), partitions(particion, accion) AS (
    SELECT 'ventas_' || y || '_base', if(y < 2023, 'ELIMINADA', 'CONSERVADA') FROM range(2020, 2025) years(y)
    UNION SELECT 'cuarentena', 'CONSERVADA'
    UNION SELECT new, 'CREADA' FROM placed WHERE new <> old
)
SELECT particion, accion, (SELECT count(*) FROM placed WHERE old = particion) AS registros_antes,
       (SELECT count(*) FROM placed WHERE new = particion) AS registros_despues,
       (SELECT coalesce(sum(total), 0) FROM placed WHERE new = particion) AS total
FROM partitions
"""
