"""Independent DuckDB reference queries for the streaming output tables after all input has been processed."""

from quipuline.plans.bank.sql import POSTED_TRANSFERS, VOTE_DECISIONS
from quipuline.plans.retail.sql import TOP_PRODUCTS_BY_CITY_MONTH

BEST_SELLERS = f"SELECT * EXCLUDE (clientes_unicos) FROM ({TOP_PRODUCTS_BY_CITY_MONTH})"

AUTHORIZATIONS = f"SELECT seq, disponible, resultado FROM ({POSTED_TRANSFERS})"

VOTE_TALLIES = f"SELECT * EXCLUDE (sucursales) FROM ({VOTE_DECISIONS})"

BRANCH_DAILY_SALES = """
SELECT fecha_venta, sucursal_id, count(*) AS registros, sum(total) AS ventas_totales,
       count(*) FILTER (created_at::DATE > fecha_venta) AS tardias
FROM ventas GROUP BY fecha_venta, sucursal_id
"""

MATCHED_LEGS = """
WITH legs AS (SELECT *, epoch_us(timestamp_inicio) AS began FROM transacciones_log WHERE timestamp_inicio IS NOT NULL)
SELECT coalesce(d.transaccion_id, c.transaccion_id) AS transaccion_id,
       d.sucursal AS sucursal_debito, d.id AS id_debito, c.sucursal AS sucursal_credito, c.id AS id_credito,
       CASE WHEN c.id IS NULL THEN 'SIN_CREDITO' WHEN d.id IS NULL THEN 'SIN_DEBITO'
            WHEN d.monto = c.monto THEN 'CUADRA' ELSE 'MONTO_DISTINTO' END AS resultado
FROM (FROM legs WHERE tipo_operacion = 'DEBITO') d FULL JOIN (FROM legs WHERE tipo_operacion = 'CREDITO') c
  ON d.transaccion_id = c.transaccion_id AND c.began BETWEEN d.began - 60000000 AND d.began + 60000000
"""

REQUEST_BURSTS = """
WITH marked AS (
    SELECT *, coalesce(epoch_us(ts) - lag(epoch_us(ts)) OVER in_time > 60000000, true) AS opens
    FROM (SELECT DISTINCT * FROM solicitudes WHERE cuenta_origen IS NOT NULL)
    WINDOW in_time AS (PARTITION BY cuenta_origen ORDER BY ts)
), runs AS (SELECT *, max(if(opens, ts, NULL)) OVER (PARTITION BY cuenta_origen ORDER BY ts) AS inicio FROM marked)
SELECT cuenta_origen, inicio, max(ts) AS fin, count(*) AS num_solicitudes,
       coalesce(sum(monto) FILTER (monto > 0), 0) AS monto
FROM runs GROUP BY cuenta_origen, inicio HAVING count(*) >= 3
"""
