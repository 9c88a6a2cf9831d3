"""Independent DuckDB reference queries for the retail jobs, using their default parameters."""

MONTHLY_PRODUCT_SALES = """
SELECT ciudad, nombre_producto, date_trunc('month', fecha_pedido)::DATE AS mes,
       sum(cantidad::DECIMAL(20, 0) * precio_unitario) AS total_ventas,
       count(DISTINCT cliente_id) AS clientes_unicos
FROM detalle_pedidos JOIN pedidos USING (pedido_id) JOIN clientes USING (cliente_id)
     JOIN productos USING (producto_id)
WHERE estado = 'Completado' AND fecha_pedido >= DATE '2024-01-01'
GROUP BY ALL
"""

TOP_PRODUCTS_BY_CITY_MONTH = f"""
SELECT ciudad, mes, row_number() OVER best_first AS rank_ventas, nombre_producto, total_ventas, clientes_unicos
FROM ({MONTHLY_PRODUCT_SALES})
WINDOW best_first AS (PARTITION BY ciudad, mes ORDER BY total_ventas DESC NULLS FIRST, nombre_producto NULLS LAST)
QUALIFY rank_ventas <= 3
"""

PRODUCTS_BOUGHT_TOGETHER = """
WITH baskets AS (
    SELECT DISTINCT pedido_id, producto_id FROM detalle_pedidos JOIN pedidos USING (pedido_id)
    WHERE estado = 'Completado' AND cantidad > 0 AND producto_id IS NOT NULL
), items AS (SELECT *, count(*) OVER (PARTITION BY producto_id) AS n FROM baskets)
SELECT a.producto_id AS producto_a, b.producto_id AS producto_b, count(*) AS pedidos_juntos,
       a.n AS pedidos_a, b.n AS pedidos_b,
       count(*) * (SELECT count(DISTINCT pedido_id) FROM baskets) / (a.n * b.n) AS elevacion
FROM items a JOIN items b ON a.pedido_id = b.pedido_id AND a.producto_id < b.producto_id
GROUP BY a.producto_id, b.producto_id, a.n, b.n HAVING count(*) >= 2
"""

COUNT_CITY_CUSTOMERS = (
    "SELECT count(*) FILTER (ciudad = 'Lima') AS total_clientes FROM clientes"
)

ACTIVE_CUSTOMERS = """
SELECT cliente_id, nombre, email FROM clientes WHERE ciudad = 'Lima' AND activo AND fecha_registro > DATE '2024-01-01'
"""

CUSTOMER_ORDERS = (
    "SELECT pedidos.*, nombre, ciudad FROM pedidos JOIN clientes USING (cliente_id)"
)

ORDERS_PER_CUSTOMER = """
SELECT cliente_id, nombre, count(pedido_id) AS total_pedidos
FROM clientes LEFT JOIN pedidos USING (cliente_id) WHERE ciudad = 'Lima' GROUP BY ALL
"""

BIG_SPENDERS = "SELECT DISTINCT cliente_id, nombre FROM clientes JOIN pedidos USING (cliente_id) WHERE total > 500"

ORDER_LINE_REPORT = """
SELECT detalle_id, nombre, total, nombre_producto
FROM detalle_pedidos JOIN pedidos USING (pedido_id) JOIN clientes USING (cliente_id)
     JOIN productos USING (producto_id)
WHERE ciudad = 'Lima' AND fecha_pedido >= DATE '2025-01-01'
"""

CUSTOMER_RANKING = """
SELECT *, rank() OVER (ORDER BY total_compras DESC NULLS FIRST) AS ranking
FROM (SELECT cliente_id, nombre, sum(total) AS total_compras
      FROM clientes JOIN pedidos USING (cliente_id) WHERE ciudad = 'Lima' GROUP BY ALL)
"""

CUSTOMER_VALUE_SUMMARY = """
WITH purchases AS (
    SELECT cliente_id, true AS ordered, total, fecha_pedido AS fecha FROM pedidos WHERE estado = 'Completado'
    UNION ALL SELECT cliente_id, false, total, fecha_venta FROM ventas
), summary AS (
    SELECT cliente_id, ciudad,
           count(*) FILTER (ordered) AS num_pedidos, coalesce(sum(total) FILTER (ordered), 0) AS total_pedidos,
           count(*) FILTER (NOT ordered) AS num_ventas,
           coalesce(sum(total) FILTER (NOT ordered), 0) AS total_ventas, max(fecha) AS ultima_compra
    FROM clientes LEFT JOIN purchases USING (cliente_id) GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY ciudad ORDER BY total_pedidos + total_ventas DESC) AS ranking_ciudad
FROM summary
"""

LOAD_COUNTS = """
WITH c AS (
    SELECT cliente_id, if(length(nombre) > 100 OR length(email) > 100 OR length(ciudad) > 50, 'wide', 'ok') AS fate
    FROM clientes
), r AS (
    SELECT producto_id, if(length(nombre_producto) > 100 OR length(categoria) > 50, 'wide', 'ok') AS fate
    FROM productos
), p AS (
    SELECT pedido_id, CASE WHEN length(estado) > 20 THEN 'wide'
                           WHEN cliente_id IS NULL OR c.fate = 'ok' THEN 'ok' ELSE 'orphan' END AS fate
    FROM pedidos LEFT JOIN c USING (cliente_id)
), fates AS (
    SELECT 'clientes' AS tabla, fate FROM c UNION ALL SELECT 'productos', fate FROM r
    UNION ALL SELECT 'pedidos', fate FROM p
    UNION ALL
    SELECT 'detalle_pedidos',
           if((pedido_id IS NULL OR p.fate = 'ok') AND (producto_id IS NULL OR r.fate = 'ok'), 'ok', 'orphan')
    FROM detalle_pedidos LEFT JOIN p USING (pedido_id) LEFT JOIN r USING (producto_id)
)
SELECT tabla, count(fate) AS leidas, count(*) FILTER (fate = 'ok') AS cargadas,
       count(*) FILTER (fate = 'wide') AS por_ancho, count(*) FILTER (fate = 'orphan') AS huerfanas
FROM unnest(['clientes', 'productos', 'pedidos', 'detalle_pedidos']) t(tabla) LEFT JOIN fates USING (tabla)
GROUP BY tabla
"""

RETAIL_TABLE_COUNTS = """
SELECT 'clientes' AS tabla, count(*) AS registros FROM clientes UNION ALL SELECT 'productos', count(*) FROM productos
UNION ALL SELECT 'pedidos', count(*) FROM pedidos UNION ALL SELECT 'detalle_pedidos', count(*) FROM detalle_pedidos
"""

GENERATED_ORDER_LINES = """
WITH sizes AS (
    SELECT nullif((SELECT count(*) FROM clientes), 0) AS c, nullif((SELECT count(*) FROM productos), 0) AS p,
           nullif((SELECT count(*) FROM pedidos), 0) AS o
), ids AS (
    SELECT g, g % o + 1 AS pedido_id, g % p + 1 AS producto_id, (g % o + 1) % c + 1 AS cliente_id
    FROM (SELECT row_number() OVER () AS g FROM detalle_pedidos), sizes WHERE c + p + o IS NOT NULL
)
SELECT g AS detalle_id, pedido_id, producto_id, (g % 5 + 1)::INT AS cantidad,
       (g % 200 + 10.99)::DECIMAL(10, 2) AS precio_unitario, cliente_id,
       DATE '2025-11-03' - (pedido_id % 180)::INT AS fecha_pedido,
       ((pedido_id % 500 + 50) * 1.19)::DECIMAL(10, 2) AS total,
       ['Completado', 'Pendiente', 'Enviado', 'Cancelado'][pedido_id % 4 + 1] AS estado,
       'Cliente_' || cliente_id AS nombre,
       ['Lima', 'Arequipa', 'Trujillo', 'Cusco', 'Piura'][cliente_id % 5 + 1] AS ciudad,
       DATE '2025-11-03' - (cliente_id % 365)::INT AS fecha_registro, cliente_id % 10 <> 0 AS activo,
       'Producto_' || producto_id AS nombre_producto,
       ['Electrónicos', 'Ropa', 'Hogar', 'Deportes'][producto_id % 4 + 1] AS categoria,
       (producto_id % 500 + 10.99)::DECIMAL(10, 2) AS precio, (producto_id % 100 + 1)::INT AS stock
FROM ids
"""

_CUSTOMER_RECORDS_CTE = r"""
parsed AS (
    SELECT DISTINCT entrada_id, operacion, cliente_id, if(json_valid(datos), datos, 'null') AS j
    FROM clientes_entrada
), records AS (
    SELECT entrada_id, operacion, cliente_id, json_keys(j) AS named,
           (j ->> 'nombre') AS nombre, (j ->> 'email') AS email, (j ->> 'ciudad') AS ciudad,
           try_cast(j ->> 'fecha_registro' AS DATE) AS fecha_registro,
           try_cast(j ->> 'activo' AS BOOLEAN) AS activo,
           json_type(j) = 'OBJECT'
           AND (nombre IS NULL OR json_type(j, 'nombre') = 'VARCHAR' AND length(nombre) <= 100)
           AND (email IS NULL OR json_type(j, 'email') = 'VARCHAR' AND length(email) <= 100)
           AND (ciudad IS NULL OR json_type(j, 'ciudad') = 'VARCHAR' AND length(ciudad) <= 50)
           AND ((j ->> 'activo') IS NULL OR json_type(j, 'activo') = 'BOOLEAN')
           AND ((j ->> 'fecha_registro') IS NULL OR fecha_registro IS NOT NULL
                AND regexp_full_match(j ->> 'fecha_registro', '\d{4}-\d\d-\d\d')) AS valid
    FROM parsed
)
"""

CUSTOMERS_AFTER_APPEND = f"""
WITH {_CUSTOMER_RECORDS_CTE}
SELECT *, NULL::BIGINT AS entrada_id FROM clientes
UNION ALL
SELECT (SELECT coalesce(max(cliente_id), 0) FROM clientes) + row_number() OVER (ORDER BY entrada_id),
       nombre, email, ciudad, fecha_registro, if(list_contains(named, 'activo'), activo, true), entrada_id
FROM records WHERE operacion = 'ALTA' AND valid
"""

CUSTOMERS_AFTER_MERGE = f"""
WITH RECURSIVE {_CUSTOMER_RECORDS_CTE}, changes AS (
    SELECT *, row_number() OVER (PARTITION BY cliente_id ORDER BY entrada_id) AS n
    FROM records WHERE cliente_id IS NOT NULL AND (operacion = 'BAJA' OR operacion = 'CAMBIO' AND valid)
), states AS (
    SELECT cliente_id, nombre, email, ciudad, fecha_registro, activo, coalesce(present, false) AS present,
           0::BIGINT AS n
    FROM (SELECT *, true AS present FROM clientes)
         FULL JOIN (SELECT DISTINCT cliente_id FROM changes) USING (cliente_id)
    UNION ALL
    SELECT s.cliente_id,
           CASE WHEN list_contains(named, 'nombre') THEN c.nombre WHEN present THEN s.nombre END,
           CASE WHEN list_contains(named, 'email') THEN c.email WHEN present THEN s.email END,
           CASE WHEN list_contains(named, 'ciudad') THEN c.ciudad WHEN present THEN s.ciudad END,
           CASE WHEN list_contains(named, 'fecha_registro') THEN c.fecha_registro
                WHEN present THEN s.fecha_registro END,
           CASE WHEN list_contains(named, 'activo') THEN c.activo WHEN present THEN s.activo ELSE true END,
           operacion = 'CAMBIO', c.n
    FROM states s JOIN changes c ON c.cliente_id = s.cliente_id AND c.n = s.n + 1
)
SELECT * EXCLUDE (present, n) FROM states QUALIFY n = max(n) OVER (PARTITION BY cliente_id) AND present
"""

_PLACEMENT_CTE = """
pending AS (
    SELECT pedido_id, count(detalle_id) AS lineas, sum(cantidad::DECIMAL(20, 0) * precio) AS total,
           bool_and(coalesce(cantidad > 0 AND precio IS NOT NULL AND stock IS NOT NULL, false)) AS valid
    FROM pedidos LEFT JOIN detalle_pedidos USING (pedido_id) LEFT JOIN productos USING (producto_id)
    WHERE estado = 'Pendiente' GROUP BY pedido_id
), short AS (
    SELECT pedido_id FROM pending JOIN detalle_pedidos USING (pedido_id) JOIN productos USING (producto_id)
    WHERE valid QUALIFY sum(cantidad) OVER (PARTITION BY producto_id ORDER BY pedido_id) > stock
), placed AS (
    SELECT *, CASE WHEN lineas = 0 THEN 'SIN_LINEAS' WHEN NOT valid THEN 'LINEA_INVALIDA'
                   WHEN pedido_id IN (FROM short) THEN 'SIN_STOCK' ELSE 'CONFIRMADO' END AS resultado
    FROM pending
)
"""

PLACED_ORDERS = f"""
WITH {_PLACEMENT_CTE}
SELECT pedido_id, lineas, resultado, if(resultado = 'CONFIRMADO', total, NULL) AS total FROM placed
"""

PLACED_LINES = f"""
WITH {_PLACEMENT_CTE}
SELECT detalle_id, pedido_id, producto_id, cantidad, precio AS precio_unitario,
       cantidad::DECIMAL(20, 0) * precio AS subtotal
FROM placed JOIN detalle_pedidos USING (pedido_id) JOIN productos USING (producto_id)
WHERE resultado = 'CONFIRMADO'
"""

STOCK_AFTER_PLACEMENT = f"""
WITH {_PLACEMENT_CTE}, units AS (SELECT * FROM placed JOIN detalle_pedidos USING (pedido_id) WHERE valid)
SELECT producto_id, p.stock AS stock_inicial, coalesce(sum(cantidad), 0)::BIGINT AS demandado,
       coalesce(sum(cantidad) FILTER (resultado = 'CONFIRMADO'), 0)::BIGINT AS vendido,
       (p.stock - vendido)::INT AS stock
FROM productos p LEFT JOIN units USING (producto_id) GROUP BY producto_id, p.stock
"""

ORDER_TOTALS = """
SELECT pedido_id, sum(cantidad::DECIMAL(20, 0) * precio_unitario) AS total_lineas
FROM detalle_pedidos WHERE pedido_id IS NOT NULL GROUP BY pedido_id
"""

REFRESHED_ORDERS = f"""
SELECT pedido_id, cliente_id, fecha_pedido, if(p.estado = 'Pendiente', total_lineas, total) AS total,
       if(p.estado = 'Pendiente', 'CONFIRMADO', p.estado) AS estado
FROM pedidos p LEFT JOIN ({ORDER_TOTALS}) USING (pedido_id)
"""

ORDER_STOCK_REPORT = """
SELECT 'PEDIDO' AS tipo, pedido_id AS id, nombre, total::VARCHAR AS valor, estado
FROM pedidos LEFT JOIN clientes USING (cliente_id)
UNION ALL SELECT 'STOCK', producto_id, nombre_producto, stock::VARCHAR, '' FROM productos
"""
