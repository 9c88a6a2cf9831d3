"""Independent DuckDB SQL reference queries for the bank jobs with default parameters."""

# Recursively processes ``claims`` in order, adding the payer's remaining balance (``disponible``) to each row.
_FUNDS_CHECK_CTE = """
queue AS (SELECT *, row_number() OVER (PARTITION BY payer ORDER BY turn) AS n FROM claims WHERE budget IS NOT NULL),
walk AS (
    SELECT payer, n, turn, claim, budget AS disponible FROM queue WHERE n = 1
    UNION ALL
    SELECT q.payer, q.n, q.turn, q.claim, w.disponible - if(w.claim <= w.disponible, w.claim, 0)
    FROM walk w JOIN queue q ON q.payer = w.payer AND q.n = w.n + 1
),
funded AS (
    SELECT claims.*, disponible, coalesce(claims.claim <= disponible, false) AS exito
    FROM claims LEFT JOIN walk USING (turn)
)
"""

_REQUESTS_CTE = """
requests AS (
    SELECT DISTINCT s.*, seq AS turn, cuenta_origen AS payer, o.saldo AS budget,
           o.sucursal AS origin_branch, o.id AS origin_id, d.sucursal AS target_branch, d.id AS target_id,
           coalesce(monto > 0, false) AS positive, coalesce(lower(d.sucursal) = lower(db_destino), false) AS reachable
    FROM solicitudes s LEFT JOIN cuentas o ON o.numero_cuenta = cuenta_origen
                       LEFT JOIN cuentas d ON d.numero_cuenta = cuenta_destino
)
"""

_ACCOUNT_MOVEMENTS_CTE = """
moved AS (
    SELECT c.*, coalesce(sent, 0) AS sent, coalesce(debits, 0) AS debits,
           coalesce(received, 0) AS received, coalesce(credits, 0) AS credits
    FROM cuentas c
    LEFT JOIN (SELECT cuenta_origen, sum(monto) AS sent, count(*) AS debits FROM funded WHERE exito GROUP BY 1)
           ON cuenta_origen = numero_cuenta
    LEFT JOIN (SELECT cuenta_destino, sum(monto) AS received, count(*) AS credits FROM funded WHERE exito GROUP BY 1)
           ON cuenta_destino = numero_cuenta
)
"""

_POSTING_CTE = f"""
WITH RECURSIVE {_REQUESTS_CTE},
claims AS (SELECT *, if(positive AND cancelada IS NOT true AND target_id IS NOT NULL, monto, NULL) AS claim
           FROM requests),
{_FUNDS_CHECK_CTE}, {_ACCOUNT_MOVEMENTS_CTE}
"""

_SETTLEMENT_CTE = f"""
WITH RECURSIVE {_REQUESTS_CTE},
claims AS (SELECT *, if(positive AND reachable, monto, NULL) AS claim FROM requests WHERE cancelada IS NOT true),
{_FUNDS_CHECK_CTE}, {_ACCOUNT_MOVEMENTS_CTE},
votes AS (
    SELECT *, 'TXN-' || strftime(ts, '%Y%m%d-%H%M-') || seq AS transaccion_id,
           positive AND coalesce(monto <= disponible, false) AS voto_origen, positive AND reachable AS voto_destino,
           if(exito, 'CONFIRMADA', 'ABORTADA') AS estado_global, upper(origin_branch) AS coordinador,
           [upper(origin_branch), upper(db_destino)] AS participantes
    FROM funded
),
legs AS (
    SELECT *, 'DEBITO' AS tipo_operacion, origin_branch AS sucursal, origin_id AS cuenta_id, voto_origen AS voto
    FROM votes
    UNION ALL
    SELECT *, 'CREDITO', if(reachable, target_branch, NULL), if(reachable, target_id, NULL), voto_destino FROM votes
)
"""

POSTED_TRANSFERS = f"""{_POSTING_CTE}
SELECT seq, cuenta_origen, cuenta_destino, monto, disponible,
       CASE WHEN cancelada THEN 'CANCELADA' WHEN NOT positive THEN 'MONTO_INVALIDO'
            WHEN origin_id IS NULL THEN 'ORIGEN_DESCONOCIDO' WHEN target_id IS NULL THEN 'DESTINO_DESCONOCIDO'
            WHEN exito THEN 'COMPLETADO' ELSE 'SALDO_INSUFICIENTE' END AS resultado
FROM funded
"""

TRANSFER_JOURNAL = f"""{_POSTING_CTE}
SELECT seq, cuenta_origen, cuenta_destino, monto, 'TRANSFERENCIA' AS tipo_operacion,
       'Transferencia entre cuentas' AS descripcion, ts AS fecha_hora, 'COMPLETADO' AS estado
FROM funded WHERE exito
"""

BALANCES_AFTER_POSTING = f"""{_POSTING_CTE}
SELECT numero_cuenta, moved.saldo AS saldo_inicial, sent AS debitado, received AS acreditado,
       moved.saldo - sent + received AS saldo
FROM moved
"""

SETTLED_TRANSFERS = f"""{_SETTLEMENT_CTE}
SELECT seq, transaccion_id, voto_origen, voto_destino, exito, estado_global,
       if(exito, 'Transferencia exitosa', 'Transferencia abortada - Verificar logs') AS mensaje,
       coordinador, participantes
FROM votes
"""

SETTLEMENT_LOG = f"""{_SETTLEMENT_CTE}
SELECT sucursal, transaccion_id, cuenta_id, tipo_operacion, monto, if(exito, 'COMMITTED', 'ABORTED') AS estado,
       ts AS timestamp_inicio, TIMESTAMP '2025-11-03' AS timestamp_prepare, TIMESTAMP '2025-11-03' AS timestamp_final,
       if(tipo_operacion = 'DEBITO', 'Preparado para débito', 'Preparado para crédito') AS descripcion
FROM legs WHERE voto
"""

SETTLEMENT_CONTROL = f"""{_SETTLEMENT_CTE}
SELECT transaccion_id, coalesce(origin_branch, 'Desconocida') AS sucursal, estado_global, participantes,
       voto_origen::INT + voto_destino::INT AS votos_commit, 2 - votos_commit AS votos_abort,
       ts AS timestamp_inicio, TIMESTAMP '2025-11-03' AS timestamp_decision, coordinador
FROM votes
"""

BALANCES_AFTER_SETTLEMENT = f"""{_SETTLEMENT_CTE}
SELECT numero_cuenta, sucursal, saldo - sent + received AS saldo, version + debits + credits AS version,
       if(debits + credits > 0, TIMESTAMP '2025-11-03', ultima_modificacion) AS ultima_modificacion
FROM moved
"""

PREPARED_LEGS = f"""{_SETTLEMENT_CTE}
SELECT seq, tipo_operacion, sucursal, cuenta_id, monto, voto,
       CASE WHEN NOT positive THEN 'MONTO_INVALIDO' WHEN cuenta_id IS NULL THEN 'CUENTA_NO_ENCONTRADA'
            WHEN NOT voto THEN 'SALDO_INSUFICIENTE' END AS motivo
FROM legs
"""

BALANCES_AFTER_SAGAS = f"""{_SETTLEMENT_CTE}
SELECT numero_cuenta, saldo - sent + received AS saldo, version + debits AS version,
       if(debits > 0, TIMESTAMP '2025-11-03', ultima_modificacion) AS ultima_modificacion
FROM moved
"""

SAGA_OUTCOMES = f"""{_SETTLEMENT_CTE}
SELECT seq, 'SAGA-' || strftime(ts, '%Y%m%d-%H%M%S-') || seq AS orden_id,
       CASE WHEN exito THEN 'COMPLETADA' WHEN voto_origen THEN 'COMPENSADA' ELSE 'FALLIDA' END AS estado,
       1 + voto_origen::INT + exito::INT AS paso_actual, exito
FROM votes
"""

UNKNOWN_ACCOUNTS = f"""
WITH {_REQUESTS_CTE}
SELECT seq, 'ORIGEN' AS lado, cuenta_origen AS numero_cuenta, 'NO_EXISTE' AS motivo
FROM requests WHERE origin_id IS NULL
UNION ALL
SELECT seq, 'DESTINO', cuenta_destino, if(target_id IS NULL, 'NO_EXISTE', 'OTRA_SUCURSAL')
FROM requests WHERE NOT reachable
"""

TRANSFER_NOTICES = """
SELECT DISTINCT seq, 'TXN-' || strftime(ts, '%Y%m%d-%H%M-') || seq AS transaccion_id,
       strftime(ts, '%Y_%m') AS periodo, cuenta_origen || ' > ' || cuenta_destino AS ruta,
       concat('Envío de $', monto, ' a ', upper(db_destino)) AS aviso
FROM solicitudes
"""

_TRANSACTIONS_CTE = """
WITH tallies AS (
    SELECT transaccion_id, count(*) AS sucursales, coalesce(sum(votos_commit), 0)::BIGINT AS yes,
           coalesce(sum(votos_abort), 0)::BIGINT AS nay,
           count(*) FILTER (estado_global = 'CONFIRMADA') AS confirmed,
           count(*) FILTER (estado_global = 'ABORTADA') AS aborted
    FROM control_2pc GROUP BY transaccion_id
), states AS (
    SELECT transaccion_id, true AS leg, estado FROM transacciones_log
    UNION ALL SELECT transaccion_id, false, estado_global FROM control_2pc
), counts AS (
    SELECT transaccion_id, count(*) FILTER (leg) AS operaciones, count(*) FILTER (NOT leg) AS controls,
           count(*) FILTER (leg AND estado = 'PREPARED') AS preparadas,
           count(*) FILTER (leg AND estado = 'COMMITTED') AS confirmadas,
           count(*) FILTER (leg AND estado = 'ABORTED') AS abortadas,
           count(*) FILTER (NOT leg AND estado = 'CONFIRMADA') AS said_commit,
           count(*) FILTER (NOT leg AND estado = 'ABORTADA') AS said_abort
    FROM states GROUP BY transaccion_id
)
"""

VOTE_DECISIONS = f"""{_TRANSACTIONS_CTE}
SELECT transaccion_id, sucursales, yes AS votos_commit, nay AS votos_abort,
       CASE WHEN yes = 2 THEN 'TODOS VOTARON COMMIT - PROCEDER A COMMIT'
            WHEN nay > 0 THEN 'HAY VOTOS ABORT - PROCEDER A ABORT' ELSE 'ESPERANDO VOTOS' END AS decision
FROM tallies
"""

BALANCES_AFTER_COMMIT = f"""{_TRANSACTIONS_CTE}, applied AS (
    SELECT sucursal, cuenta_id AS id, count(*) AS n, sum(if(tipo_operacion = 'DEBITO', -monto, monto)) AS net
    FROM transacciones_log JOIN tallies USING (transaccion_id)
    WHERE yes = 2 AND aborted = 0 AND estado = 'PREPARED' AND monto IS NOT NULL
      AND tipo_operacion IN ('DEBITO', 'CREDITO')
    GROUP BY ALL
)
SELECT numero_cuenta, coalesce(n, 0) AS aplicadas, c.saldo + coalesce(net, 0) AS saldo,
       version + aplicadas AS version, if(n > 0, TIMESTAMP '2025-11-03', ultima_modificacion) AS ultima_modificacion,
       c.saldo + coalesce(net, 0) < 0 AS sobregiro
FROM cuentas c LEFT JOIN applied USING (sucursal, id)
"""

LOG_AFTER_ABORT = f"""{_TRANSACTIONS_CTE}, marked AS (
    SELECT *, coalesce(confirmed = 0 AND (aborted > 0 OR nay > 0 AND yes <> 2), false)
              AND coalesce(estado, '') NOT IN ('COMMITTED', 'ABORTED') AS cambiada
    FROM transacciones_log LEFT JOIN tallies USING (transaccion_id)
)
SELECT sucursal, id, transaccion_id, if(cambiada, 'ABORTED', estado) AS estado,
       if(cambiada, TIMESTAMP '2025-11-03', timestamp_final) AS timestamp_final, cambiada
FROM marked
"""

RECOVERY_PLAN = f"""{_TRANSACTIONS_CTE}
SELECT transaccion_id,
       CASE WHEN confirmadas + said_commit > 0 THEN if(abortadas + said_abort > 0, 'REVISAR', 'CONFIRMAR')
            WHEN abortadas + said_abort = 0 AND yes = 2 THEN 'CONFIRMAR' ELSE 'ABORTAR' END AS accion,
       operaciones - confirmadas - abortadas AS operaciones_abiertas,
       controls - said_commit - said_abort AS controles_abiertos
FROM counts LEFT JOIN tallies USING (transaccion_id) WHERE operaciones_abiertas + controles_abiertos > 0
"""

TRANSACTION_AUDIT = f"""{_TRANSACTIONS_CTE}
SELECT transaccion_id, operaciones, preparadas, confirmadas, abortadas,
       CASE WHEN controls = 0 THEN 'SIN_CONTROL' WHEN said_commit > 0 AND said_abort > 0 THEN 'CONFLICTO'
            WHEN said_commit > 0 THEN 'CONFIRMADA' WHEN said_abort > 0 THEN 'ABORTADA'
            ELSE 'ABIERTA' END AS estado_control,
       preparadas > 0 AS en_duda,
       estado_control = 'CONFLICTO' OR estado_control = 'CONFIRMADA' AND abortadas > 0
           OR estado_control = 'ABORTADA' AND confirmadas > 0 OR confirmadas > 0 AND abortadas > 0 AS incoherente
FROM counts
"""

_SAGAS_CTE = """
documents AS (SELECT *, if(json_valid(datos), datos, 'null') AS j FROM saga_ordenes),
progress AS (
    SELECT orden_id, list(numero_paso) FILTER (estado = 'EJECUTADO') AS done,
           list(numero_paso) FILTER (estado = 'FALLIDO') AS broken
    FROM saga_pasos GROUP BY orden_id
),
sagas AS (
    SELECT orden_id, estado, timestamp_inicio, timestamp_final,
           coalesce(done, []) AS executed, coalesce(broken, []) AS failed,
           if(json_type(j, 'cuenta_origen') = 'VARCHAR', j ->> 'cuenta_origen', NULL) AS cuenta_origen,
           if(json_type(j, 'cuenta_destino') = 'VARCHAR', j ->> 'cuenta_destino', NULL) AS cuenta_destino,
           if(json_type(j, 'db_destino') = 'VARCHAR', lower(j ->> 'db_destino'), NULL) AS db_destino,
           try_cast(if(json_type(j, 'monto') <> 'VARCHAR', j ->> 'monto', NULL) AS DECIMAL(15, 2)) AS monto
    FROM documents LEFT JOIN progress USING (orden_id)
)
"""

_COMPENSATION_CTE = f"""
WITH RECURSIVE {_SAGAS_CTE},
claims AS (
    SELECT s.*, orden_id AS turn, cuenta_destino AS payer, d.saldo AS budget,
           list_contains(executed, 1) AS reserved, list_contains(executed, 2) AS credited,
           reserved AND o.id IS NOT NULL AS released,
           if(credited AND monto > 0 AND lower(d.sucursal) = db_destino, monto, NULL) AS claim
    FROM sagas s LEFT JOIN cuentas o ON o.numero_cuenta = cuenta_origen
                 LEFT JOIN cuentas d ON d.numero_cuenta = cuenta_destino
    WHERE len(failed) > 0 AND list_has_any(executed, [1, 2])
),
{_FUNDS_CHECK_CTE}
"""

COMPENSATED_SAGAS = f"""{_COMPENSATION_CTE}
SELECT orden_id, exito AS credito_revertido, released AS fondos_desbloqueados,
       if(credited = exito AND reserved = released, 'COMPENSADA', 'COMPENSANDO') AS estado
FROM funded
"""

BALANCES_AFTER_COMPENSATION = f"""{_COMPENSATION_CTE}
SELECT numero_cuenta, coalesce(taken, 0) AS revertido, saldo - revertido AS saldo, version - coalesce(n, 0) AS version
FROM cuentas
LEFT JOIN (SELECT payer, sum(monto) AS taken FROM funded WHERE exito GROUP BY 1) ON payer = numero_cuenta
LEFT JOIN (SELECT cuenta_origen, count(*) AS n FROM funded WHERE released GROUP BY 1) ON cuenta_origen = numero_cuenta
"""

SAGA_RESTARTS = f"""
WITH {_SAGAS_CTE}, unfinished AS (
    SELECT *, list_has_any(failed, [1, 2, 3]) AS undo,
           if(undo, list_max([n FOR n IN [1, 2, 3] IF list_contains(executed, n)]),
                    list_min([n FOR n IN [1, 2, 3] IF NOT list_contains(executed, n)])) AS paso
    FROM sagas WHERE coalesce(estado, '') NOT IN ('COMPLETADA', 'FALLIDA', 'COMPENSADA')
)
SELECT orden_id, CASE WHEN paso IS NULL THEN 'CERRAR' WHEN undo THEN 'COMPENSAR' ELSE 'EJECUTAR' END AS accion,
       paso, if(list_contains(executed, 2) AND NOT list_contains(executed, 3), monto, 0) AS monto_en_vuelo
FROM unfinished
"""

FINISHED_SAGAS = f"""
WITH RECURSIVE {_SAGAS_CTE},
claims AS (
    SELECT orden_id AS turn, cuenta_origen AS payer, monto, o.saldo AS budget,
           if(monto > 0 AND lower(d.sucursal) = db_destino, monto, NULL) AS claim
    FROM sagas LEFT JOIN cuentas o ON o.numero_cuenta = cuenta_origen
               LEFT JOIN cuentas d ON d.numero_cuenta = cuenta_destino
    WHERE coalesce(estado, '') NOT IN ('COMPLETADA', 'FALLIDA', 'COMPENSADA') AND len(failed) = 0
      AND list_contains(executed, 2) AND NOT list_contains(executed, 3)
),
{_FUNDS_CHECK_CTE}
SELECT turn AS orden_id, payer AS cuenta_origen, monto, if(exito, 'COMPLETADA', 'COMPENSANDO') AS estado FROM funded
"""

RECOVERY_EVENTS = f"""
WITH RECURSIVE {_SAGAS_CTE},
claims AS (
    SELECT orden_id AS turn, cuenta_origen AS payer, o.saldo AS budget, monto AS claim
    FROM sagas JOIN cuentas o ON o.numero_cuenta = cuenta_origen
               JOIN cuentas d ON d.numero_cuenta = cuenta_destino AND lower(d.sucursal) = db_destino
    WHERE coalesce(estado, '') NOT IN ('COMPLETADA', 'FALLIDA', 'COMPENSADA') AND len(failed) = 0
      AND list_has_all(executed, [1, 2]) AND NOT list_contains(executed, 3) AND monto > 0
),
{_FUNDS_CHECK_CTE},
events(orden_id, tipo_evento, descripcion) AS (
    SELECT turn, 'PASO COMPLETADO', 'Paso 3: Débito confirmado' FROM funded WHERE exito
    UNION ALL
    SELECT orden_id, 'COMPENSACION_EJECUTADA', 'Compensación Paso 1: Fondos desbloqueados'
    FROM sagas SEMI JOIN cuentas ON numero_cuenta = cuenta_origen WHERE len(failed) > 0 AND list_contains(executed, 1)
)
SELECT row_number() OVER (ORDER BY orden_id) AS id, *, TIMESTAMP '2025-11-03' AS timestamp_evento FROM events
"""

SAGA_JOURNAL = """
WITH steps AS (
    FROM saga_pasos SEMI JOIN saga_ordenes USING (orden_id) WHERE numero_paso BETWEEN 1 AND 3
    QUALIFY id = max(id) OVER (PARTITION BY orden_id, numero_paso)
), events(orden_id, place, tipo_evento, descripcion, timestamp_evento) AS (
    SELECT orden_id, numero_paso, 'PASO COMPLETADO', 'Paso ' || numero_paso || ': '
           || ['Fondos bloqueados', 'Fondos acreditados en destino', 'Débito confirmado'][numero_paso],
           timestamp_ejecucion
    FROM steps WHERE estado IN ('EJECUTADO', 'COMPENSADO')
    UNION ALL
    SELECT orden_id, numero_paso, 'PASO_FALLIDO', 'Paso ' || numero_paso || ': ' || error_mensaje, timestamp_ejecucion
    FROM steps WHERE estado = 'FALLIDO' AND numero_paso < 3
    UNION ALL
    SELECT orden_id, 4, 'COMPENSACION_EJECUTADA', 'Compensación Paso 1: Fondos desbloqueados', timestamp_compensacion
    FROM steps WHERE estado = 'COMPENSADO' AND numero_paso = 1
)
SELECT row_number() OVER (ORDER BY timestamp_evento NULLS LAST, orden_id, place) AS id, orden_id,
       row_number() OVER (PARTITION BY orden_id ORDER BY place)::INT AS numero_evento,
       tipo_evento, descripcion, timestamp_evento
FROM events
"""

CONSOLIDATED_MOVEMENTS = f"""
WITH {_SAGAS_CTE}, legs AS (
    SELECT l.*, numero_cuenta
    FROM transacciones_log l LEFT JOIN cuentas c ON c.sucursal = l.sucursal AND c.id = cuenta_id
    WHERE estado = 'COMMITTED' QUALIFY count(*) OVER (PARTITION BY transaccion_id) = 2
), transfers(fuente, referencia, cuenta_origen, cuenta_destino, monto, fecha_hora) AS (
    SELECT '2PC', transaccion_id, d.numero_cuenta, c.numero_cuenta, monto,
           greatest(d.timestamp_final, c.timestamp_final)
    FROM legs d JOIN legs c USING (transaccion_id, monto)
    WHERE d.tipo_operacion = 'DEBITO' AND c.tipo_operacion = 'CREDITO'
    UNION ALL
    SELECT 'SAGA', orden_id, cuenta_origen, cuenta_destino, monto, timestamp_final
    FROM sagas WHERE estado = 'COMPLETADA'
)
SELECT row_number() OVER (ORDER BY fecha_hora NULLS LAST, fuente, referencia) AS id, * EXCLUDE (fecha_hora),
       'TRANSFERENCIA' AS tipo_operacion, 'Transferencia entre cuentas' AS descripcion, fecha_hora,
       'COMPLETADO' AS estado
FROM transfers
WHERE monto > 0 AND monto < 10000000000
  AND cuenta_origen IN (SELECT numero_cuenta FROM cuentas) AND cuenta_destino IN (SELECT numero_cuenta FROM cuentas)
"""

AVAILABLE_BALANCES = f"""
WITH {_SAGAS_CTE}, prepared AS (
    SELECT sucursal, cuenta_id AS id, sum(monto) FILTER (tipo_operacion = 'DEBITO') AS debits,
           sum(monto) FILTER (tipo_operacion = 'CREDITO') AS credits
    FROM transacciones_log WHERE estado = 'PREPARED' AND monto > 0 GROUP BY ALL
), reserved AS (
    SELECT cuenta_origen AS numero_cuenta, sum(monto) AS held FROM sagas
    WHERE monto > 0 AND list_contains(executed, 1) AND NOT list_contains(executed, 3) GROUP BY ALL
)
SELECT numero_cuenta, saldo, coalesce(debits, 0) AS retenido_2pc, coalesce(held, 0) AS retenido_sagas,
       coalesce(credits, 0) AS por_acreditar, saldo - retenido_2pc - retenido_sagas AS disponible
FROM cuentas LEFT JOIN prepared USING (sucursal, id) LEFT JOIN reserved USING (numero_cuenta)
"""

TRANSACTION_LOOKUP = """
WITH asked AS (FROM cuentas WHERE numero_cuenta IN ('LM-0000000001', 'CZ-0000000001')),
legs AS (
    SELECT l.*, numero_cuenta, titular, saldo
    FROM transacciones_log l LEFT JOIN cuentas c ON c.sucursal = l.sucursal AND c.id = cuenta_id
)
SELECT transaccion_id, sucursal, id, tipo_operacion, monto, estado, numero_cuenta, titular, saldo,
       estado_global, votos_commit, votos_abort
FROM legs FULL JOIN control_2pc USING (transaccion_id, sucursal)
WHERE transaccion_id IN (SELECT max(transaccion_id) FROM control_2pc
                         UNION SELECT transaccion_id FROM legs SEMI JOIN asked USING (numero_cuenta))
UNION ALL BY NAME
SELECT sucursal, numero_cuenta, titular, saldo FROM asked ANTI JOIN legs USING (numero_cuenta)
"""

SAGA_MONEY_FINDINGS = f"""
WITH {_SAGAS_CTE}
SELECT orden_id, 'DINERO_PERDIDO' AS hallazgo, cuenta_destino, monto
FROM sagas ANTI JOIN cuentas ON numero_cuenta = cuenta_destino AND lower(sucursal) = db_destino
WHERE estado = 'COMPLETADA'
UNION ALL
SELECT orden_id, 'CREDITO_SIN_REVERTIR', cuenta_destino, monto
FROM sagas WHERE estado IN ('COMPENSADA', 'FALLIDA') AND list_contains(executed, 2)
"""

SAGA_STEP_REPORT = f"""
WITH {_SAGAS_CTE}, steps AS (
    SELECT db_destino, numero_paso, p.estado, epoch_us(timestamp_ejecucion) - epoch_us(timestamp_inicio) AS delay
    FROM saga_pasos p JOIN sagas USING (orden_id) WHERE numero_paso IS NOT NULL
    QUALIFY id = max(id) OVER (PARTITION BY orden_id, numero_paso)
)
SELECT db_destino, numero_paso, count(*) AS pasos, count(*) FILTER (estado = 'EJECUTADO') AS ejecutados,
       count(*) FILTER (estado = 'FALLIDO') AS fallidos, count(*) FILTER (estado = 'COMPENSADO') AS compensados,
       list(delay ORDER BY delay NULLS LAST)[(count(delay) * 50 + 99) // 100] AS mediana_us,
       list(delay ORDER BY delay NULLS LAST)[(count(delay) * 95 + 99) // 100] AS p95_us
FROM steps GROUP BY db_destino, numero_paso
"""

LATEST_SAGA_STEPS = """
SELECT id, orden_id, s.estado AS estado_saga, numero_paso, nombre_paso, p.estado,
       accion_ejecutada, compensacion_ejecutada, error_mensaje
FROM saga_pasos p
JOIN (FROM saga_ordenes ORDER BY timestamp_inicio DESC NULLS FIRST, orden_id DESC LIMIT 1) s USING (orden_id)
"""

LATEST_LOG_ENTRIES = """
SELECT sucursal, (row_number() OVER newest_first)::INT AS posicion,
       id, transaccion_id, cuenta_id, tipo_operacion, monto, estado, timestamp_inicio
FROM transacciones_log
WINDOW newest_first AS (PARTITION BY sucursal ORDER BY timestamp_inicio DESC NULLS FIRST, id DESC)
QUALIFY posicion <= 5
"""

LOG_TEXT_MATCHES = r"""
SELECT sucursal, id, patron, transaccion_id, descripcion
FROM transacciones_log
JOIN (VALUES (1, '.*SIN FONDOS.*'), (2, 'Env.o.*lote.7'), (3, '.*2%.*')) p(patron, expression)
  ON regexp_full_match(descripcion, expression, 's')
"""

_SIGNED_LEGS = "(SELECT *, if(tipo_operacion = 'DEBITO', -monto, monto) AS importe FROM transacciones_log)"

SIGNED_BALANCES = f"SELECT sucursal, cuenta_id, sum(importe) AS balance FROM {_SIGNED_LEGS} GROUP BY ALL"

BRANCH_RECONCILIATION = f"""
SELECT transaccion_id, sucursal, sum(importe) AS balance_transaccion, neto, coalesce(neto = 0, false) AS cuadra
FROM (SELECT *, sum(importe) OVER (PARTITION BY transaccion_id) AS neto FROM {_SIGNED_LEGS}) GROUP BY ALL
"""

ACCOUNT_STATEMENTS = f"""
SELECT numero_cuenta, row_number() OVER so_far AS linea, transaccion_id, timestamp_inicio, importe,
       sum(importe) OVER so_far AS acumulado
FROM {_SIGNED_LEGS} l JOIN cuentas c ON c.sucursal = l.sucursal AND c.id = l.cuenta_id
WHERE estado = 'COMMITTED' AND tipo_operacion IN ('DEBITO', 'CREDITO') AND monto IS NOT NULL
WINDOW so_far AS (PARTITION BY numero_cuenta ORDER BY timestamp_inicio NULLS LAST, l.id)
"""

INTERBRANCH_DAILY_POSITIONS = """
WITH legs AS (
    FROM transacciones_log WHERE estado = 'COMMITTED' QUALIFY count(*) OVER (PARTITION BY transaccion_id) = 2
), sent AS (
    SELECT d.timestamp_inicio::DATE AS fecha, d.sucursal AS sucursal_origen, c.sucursal AS sucursal_destino,
           count(*) AS transferencias, sum(monto) AS enviado
    FROM legs d JOIN legs c USING (transaccion_id, monto)
    WHERE d.tipo_operacion = 'DEBITO' AND c.tipo_operacion = 'CREDITO' AND d.sucursal <> c.sucursal
      AND d.timestamp_inicio IS NOT NULL
    GROUP BY ALL
)
SELECT a.*, a.enviado - coalesce(b.enviado, 0) AS neto
FROM sent a LEFT JOIN sent b
  ON a.fecha = b.fecha AND a.sucursal_origen = b.sucursal_destino AND a.sucursal_destino = b.sucursal_origen
"""

ACCOUNT_LOCK_CONTENTION = """
WITH legs AS (
    SELECT sucursal, cuenta_id, id, epoch_us(timestamp_inicio) AS began, epoch_us(timestamp_final) AS ended
    FROM transacciones_log WHERE cuenta_id IS NOT NULL AND timestamp_final > timestamp_inicio
), waits AS (
    SELECT a.*, count(b.id) AS ahead, coalesce(max(b.ended), a.began) AS free_from
    FROM legs a LEFT JOIN legs b ON a.sucursal = b.sucursal AND a.cuenta_id = b.cuenta_id
                                AND (b.began, b.id) < (a.began, a.id) AND b.ended > a.began
    GROUP BY a.sucursal, a.cuenta_id, a.id, a.began, a.ended
)
SELECT sucursal, cuenta_id, count(*) AS operaciones, max(ahead) + 1 AS max_simultaneas,
       count(*) FILTER (ahead > 0) AS con_espera,
       sum(greatest(ended - free_from, 0))::BIGINT AS microsegundos_ocupada
FROM waits GROUP BY ALL
"""

CROSSING_TRANSFERS = """
SELECT DISTINCT a.seq AS seq_a, b.seq AS seq_b, a.cuenta_origen, a.cuenta_destino,
       abs(epoch_us(a.ts) - epoch_us(b.ts)) AS microsegundos
FROM solicitudes a JOIN solicitudes b ON a.cuenta_origen = b.cuenta_destino AND a.cuenta_destino = b.cuenta_origen
WHERE a.seq < b.seq AND a.cuenta_origen <> a.cuenta_destino AND microsegundos <= 5000000
"""

DEADLOCK_CYCLES = """
WITH RECURSIVE arrows AS (
    SELECT DISTINCT date_trunc('minute', ts) AS minuto, cuenta_origen AS src, cuenta_destino AS dst
    FROM solicitudes WHERE cuenta_origen <> cuenta_destino
), reach AS (
    FROM arrows
    UNION SELECT r.minuto, r.src, a.dst FROM reach r JOIN arrows a ON a.minuto = r.minuto AND a.src = r.dst
)
SELECT a.minuto, a.src AS numero_cuenta, min(a.dst) AS nudo, count(*) AS num_cuentas
FROM reach a JOIN reach b ON a.minuto = b.minuto AND a.src = b.dst AND a.dst = b.src GROUP BY ALL
"""

DEADLOCK_VICTIMS = f"""
WITH knots AS ({DEADLOCK_CYCLES}), tied AS (
    SELECT DISTINCT a.minuto, a.nudo, seq, cuenta_origen, cuenta_destino
    FROM solicitudes JOIN knots a ON a.minuto = date_trunc('minute', ts) AND a.numero_cuenta = cuenta_origen
                     JOIN knots b ON b.minuto = a.minuto AND b.nudo = a.nudo AND b.numero_cuenta = cuenta_destino
    WHERE cuenta_origen <> cuenta_destino
)
FROM tied
QUALIFY (cuenta_origen > cuenta_destino)
        = (avg((cuenta_origen > cuenta_destino)::INT) OVER (PARTITION BY minuto, nudo) <= 0.5)
"""

BLOCKED_LEGS = """
WITH legs AS (
    SELECT *, epoch_us(timestamp_inicio) AS began, epoch_us(timestamp_final) AS ended
    FROM transacciones_log WHERE timestamp_final > timestamp_inicio
)
SELECT sucursal, cuenta_id, a.id, a.transaccion_id, b.transaccion_id AS bloqueada_por,
       least(a.ended, b.ended) - a.began AS microsegundos
FROM legs a JOIN legs b USING (sucursal, cuenta_id) WHERE (b.began, b.id) < (a.began, a.id) AND b.ended > a.began
QUALIFY row_number() OVER (PARTITION BY sucursal, a.id ORDER BY b.ended DESC, b.id DESC) = 1
"""
