"""Reference SQL (DuckDB dialect) for the jobs whose result plain SQL can state.

Each constant is a complete statement over the stored tables, registered as
views under their table names.  It restates a job's definition with plain
window functions and aggregates on a single machine, independently of the
Spark code, and the tests compare the two results row for row.  The shared
prefix parses the wire records with DuckDB's own JSON and base64 functions.
"""

from __future__ import annotations

# Distinct records, their parse and error class, and the valid frames.
_PARSED = r"""
WITH _rec AS (
  SELECT * FROM frame_messages
  QUALIFY row_number() OVER (PARTITION BY topic, kafka_partition, kafka_offset ORDER BY broker_time) = 1
),
_txt AS (SELECT *, TRY(decode(value)) AS _s FROM _rec),
_js AS (
  SELECT *, CASE WHEN _s IS NOT NULL AND json_valid(_s) AND json_type(_s::JSON) = 'OBJECT' THEN _s::JSON END AS _j
  FROM _txt
),
_ty AS (
  SELECT *,
    json_type(_j, '$.cameraId') AS _t_cam, json_type(_j, '$.frameId') AS _t_fid,
    json_type(_j, '$.timestamp') AS _t_ts, json_type(_j, '$.rows') AS _t_rows,
    json_type(_j, '$.cols') AS _t_cols, json_type(_j, '$.data') AS _t_data,
    json_type(_j, '$.face') AS _t_face
  FROM _js
),
_c1 AS (
  SELECT *, CASE
    WHEN _j IS NULL
      OR (coalesce(_t_cam, 'NULL') <> 'NULL' AND (_t_cam NOT IN ('BIGINT', 'UBIGINT') OR TRY_CAST(_j->>'$.cameraId' AS INTEGER) IS NULL))
      OR (coalesce(_t_fid, 'NULL') <> 'NULL' AND (_t_fid NOT IN ('BIGINT', 'UBIGINT') OR TRY_CAST(_j->>'$.frameId' AS BIGINT) IS NULL))
      OR (coalesce(_t_rows, 'NULL') <> 'NULL' AND (_t_rows NOT IN ('BIGINT', 'UBIGINT') OR TRY_CAST(_j->>'$.rows' AS INTEGER) IS NULL))
      OR (coalesce(_t_cols, 'NULL') <> 'NULL' AND (_t_cols NOT IN ('BIGINT', 'UBIGINT') OR TRY_CAST(_j->>'$.cols' AS INTEGER) IS NULL))
      OR (coalesce(_t_face, 'NULL') <> 'NULL' AND (_t_face NOT IN ('BIGINT', 'UBIGINT') OR TRY_CAST(_j->>'$.face' AS INTEGER) IS NULL))
      OR (coalesce(_t_ts, 'NULL') <> 'NULL' AND _t_ts NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE'))
      OR (coalesce(_t_data, 'NULL') <> 'NULL' AND _t_data <> 'VARCHAR')
      THEN 'unreadable'
    WHEN coalesce(_t_cam, 'NULL') = 'NULL' OR coalesce(_t_fid, 'NULL') = 'NULL' OR coalesce(_t_ts, 'NULL') = 'NULL'
      OR coalesce(_t_rows, 'NULL') = 'NULL' OR coalesce(_t_cols, 'NULL') = 'NULL'
      OR coalesce(_t_data, 'NULL') = 'NULL' OR coalesce(_t_face, 'NULL') = 'NULL'
      THEN 'missing'
  END AS _e1
  FROM _ty
),
_c2 AS (
  SELECT topic, kafka_partition, kafka_offset, broker_time, msg_key, value, _e1,
    CASE WHEN _e1 IS NULL THEN TRY_CAST(_j->>'$.cameraId' AS INTEGER) END AS camera_id,
    CASE WHEN _e1 IS NULL THEN TRY_CAST(_j->>'$.frameId' AS BIGINT) END AS frame_id,
    CASE WHEN _e1 IS NULL THEN make_timestamp(CAST(ROUND(TRY_CAST(_j->>'$.timestamp' AS DECIMAL(38, 9)) * 1000000) AS BIGINT)) END AS event_time,
    CASE WHEN _e1 IS NULL THEN TRY_CAST(_j->>'$.rows' AS INTEGER) END AS height,
    CASE WHEN _e1 IS NULL THEN TRY_CAST(_j->>'$.cols' AS INTEGER) END AS width,
    CASE WHEN _e1 IS NULL THEN TRY_CAST(_j->>'$.face' AS INTEGER) END AS face,
    CASE WHEN _e1 IS NULL THEN _j->>'$.data' END AS _data
  FROM _c1
),
records AS (
  SELECT *, CASE
    WHEN _e1 IS NOT NULL THEN _e1
    WHEN NOT (length(_data) % 4 = 0 AND regexp_full_match(_data, '[A-Za-z0-9+/]*={0,2}')) THEN 'bad_payload'
    WHEN height < 1 OR width < 1 OR octet_length(TRY(from_base64(_data))) <> CAST(height AS BIGINT) * width * 3 THEN 'bad_image'
  END AS error
  FROM _c2
),
valid AS (SELECT *, from_base64(_data) AS payload FROM records WHERE error IS NULL)
"""

PARSE_FRAME_MESSAGES_SQL = _PARSED + r"""
SELECT topic, kafka_partition, kafka_offset, broker_time, camera_id, frame_id, event_time, height, width, face,
       CASE WHEN error IS NULL THEN from_base64(_data) END AS payload, error
FROM records
"""

READ_FRAME_MESSAGES_SQL = r"""
SELECT topic, kafka_partition, kafka_offset, broker_time, msg_key, value FROM frame_messages
QUALIFY row_number() OVER (PARTITION BY topic, kafka_partition, kafka_offset ORDER BY broker_time) = 1
"""

QUARANTINED_RECORDS_SQL = _PARSED + r"""
SELECT topic, kafka_partition, kafka_offset, broker_time, error, camera_id, frame_id, value
FROM records WHERE error IS NOT NULL
"""

FACE_FRAMES_SQL = _PARSED + r"""
SELECT topic, kafka_partition, kafka_offset, camera_id, frame_id, event_time, face FROM valid WHERE face = 1
"""

FACE_COUNTS_SQL = _PARSED + r"""
SELECT camera_id, count(*)::BIGINT AS face_frames FROM valid WHERE face = 1 GROUP BY camera_id
"""

TOP_FACE_CAMERAS_SQL = _PARSED + r"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, camera_id) AS INTEGER) AS rank,
         camera_id, count(*)::BIGINT AS face_frames
  FROM valid WHERE face = 1 GROUP BY camera_id
) WHERE rank <= 10
"""

FACE_COUNTS_WINDOWED_SQL = _PARSED + r"""
SELECT camera_id, make_timestamp(epoch_us(event_time) // 2000000 * 2000000) AS window_start,
       count(*)::BIGINT AS face_frames
FROM valid WHERE face = 1 GROUP BY ALL
"""

FACE_COUNTS_BY_ARRIVAL_SQL = _PARSED + r"""
SELECT make_timestamp(epoch_us(broker_time) // 2000000 * 2000000) AS batch_start, camera_id,
       count(*)::BIGINT AS face_frames
FROM valid WHERE face = 1 GROUP BY ALL
"""

FACE_COUNT_LINES_SQL = _PARSED + r"""
SELECT make_timestamp(epoch_us(broker_time) // 2000000 * 2000000) AS batch_start,
       printf('(%d, %d)', camera_id, count(*)) AS line
FROM valid WHERE face = 1 GROUP BY make_timestamp(epoch_us(broker_time) // 2000000 * 2000000), camera_id
"""

HOURLY_FACE_RATIO_SQL = _PARSED + r"""
SELECT camera_id, date_trunc('hour', event_time) AS hour_start, count(*)::BIGINT AS frames,
       count(*) FILTER (WHERE face = 1)::BIGINT AS face_frames,
       (count(*) FILTER (WHERE face = 1))::DOUBLE / count(*) AS ratio
FROM valid GROUP BY ALL
"""

CAMERA_SUMMARY_SQL = _PARSED + r"""
SELECT camera_id,
  count(*) FILTER (WHERE error IS NULL)::BIGINT AS records,
  count(DISTINCT (frame_id, event_time)) FILTER (WHERE error IS NULL)::BIGINT AS frames,
  count(*) FILTER (WHERE error IN ('bad_payload', 'bad_image'))::BIGINT AS bad,
  min(event_time) FILTER (WHERE error IS NULL) AS first_time,
  max(event_time) FILTER (WHERE error IS NULL) AS last_time,
  count(*) FILTER (WHERE error IS NULL AND face = 1)::BIGINT AS face_frames,
  coalesce(sum(CAST(height AS BIGINT) * width * 3) FILTER (WHERE error IS NULL), 0)::BIGINT AS payload_bytes,
  list_sort(list(DISTINCT {'height': height, 'width': width}) FILTER (WHERE error IS NULL)) AS sizes
FROM records WHERE camera_id IS NOT NULL
GROUP BY camera_id HAVING count(*) FILTER (WHERE error IS NULL) > 0
"""

CLOCK_SKEW_BY_CAMERA_SQL = _PARSED + r"""
SELECT camera_id, count(*)::BIGINT AS frames,
       min(epoch_us(broker_time) - epoch_us(event_time)) / 1000.0 AS min_lag_ms,
       count(*) FILTER (WHERE broker_time < event_time)::BIGINT AS frames_ahead
FROM valid GROUP BY camera_id
"""

LATE_FRAMES_SQL = _PARSED + r"""
SELECT topic, kafka_partition, kafka_offset, camera_id, frame_id, event_time, broker_time,
       epoch_us(broker_time) - epoch_us(event_time) AS lateness_us,
       make_timestamp(epoch_us(event_time) // 2000000 * 2000000) AS window_start
FROM valid WHERE epoch_us(broker_time) - epoch_us(event_time) > 10000000
"""

DUPLICATE_DELIVERIES_SQL = _PARSED + r"""
SELECT camera_id, frame_id, event_time, count(*)::BIGINT AS copies,
       min(broker_time) AS first_broker_time, max(broker_time) AS last_broker_time,
       list_sort(list(DISTINCT kafka_partition)) AS partitions,
       count(DISTINCT value) = 1 AS same_value
FROM valid GROUP BY camera_id, frame_id, event_time HAVING count(*) >= 2
"""

PARTITION_LOAD_HOURLY_SQL = _PARSED + r"""
SELECT topic, kafka_partition, date_trunc('hour', broker_time) AS hour_start, count(*)::BIGINT AS records,
       coalesce(sum(octet_length(value)), 0)::BIGINT AS value_bytes,
       count(*) FILTER (WHERE error IS NOT NULL)::BIGINT AS bad,
       count(DISTINCT camera_id) FILTER (WHERE error IS NULL)::BIGINT AS cameras
FROM records GROUP BY ALL
"""

LATEST_FRAME_PER_CAMERA_SQL = _PARSED + r"""
SELECT camera_id, frame_id, event_time, broker_time, height, width, face, payload FROM valid
QUALIFY row_number() OVER (PARTITION BY camera_id ORDER BY broker_time DESC, kafka_partition DESC, kafka_offset DESC) = 1
"""

DEDUPED_FRAMES_SQL = _PARSED + r"""
SELECT camera_id, frame_id, event_time, kafka_partition, kafka_offset, broker_time, height, width, face,
       count(*) OVER (PARTITION BY camera_id, frame_id, event_time)::BIGINT AS copies
FROM valid
QUALIFY row_number() OVER (PARTITION BY camera_id, frame_id, event_time
                           ORDER BY broker_time, kafka_partition, kafka_offset) = 1
"""

_IDENTITIES = r""",
ids AS (
  SELECT camera_id, frame_id, event_time, any_value(height) AS height, any_value(width) AS width,
         max(face) AS face, any_value(sha256(payload)) AS digest
  FROM valid GROUP BY camera_id, frame_id, event_time
)
"""

COLLECTOR_RUNS_SQL = _PARSED + _IDENTITIES + r""",
f AS (
  SELECT *, CASE WHEN lag(frame_id) OVER w IS NULL OR frame_id < lag(frame_id) OVER w THEN 1 ELSE 0 END AS s
  FROM ids WINDOW w AS (PARTITION BY camera_id ORDER BY event_time, frame_id)
),
r AS (
  SELECT *, sum(s) OVER (PARTITION BY camera_id ORDER BY event_time, frame_id ROWS UNBOUNDED PRECEDING) - 1 AS run_no
  FROM f
)
SELECT camera_id, run_no::BIGINT AS run_no, min(event_time) AS start_time, max(event_time) AS end_time,
       count(*)::BIGINT AS frames,
       first(frame_id ORDER BY event_time, frame_id) AS first_frame_id,
       last(frame_id ORDER BY event_time, frame_id) AS last_frame_id,
       (last(frame_id ORDER BY event_time, frame_id) - first(frame_id ORDER BY event_time, frame_id) + 1
        - count(DISTINCT frame_id))::BIGINT AS missing
FROM r GROUP BY camera_id, run_no
"""

FRAME_GAPS_SQL = _PARSED + _IDENTITIES + r""",
g AS (
  SELECT camera_id, event_time, frame_id,
         lag(event_time) OVER w AS prev_time, lag(frame_id) OVER w AS prev_frame_id
  FROM ids WINDOW w AS (PARTITION BY camera_id ORDER BY event_time, frame_id)
)
SELECT camera_id, event_time, frame_id, prev_time, prev_frame_id,
       (epoch_us(event_time) - epoch_us(prev_time)) / 1000.0 AS gap_ms,
       frame_id <= prev_frame_id AS restart
FROM g WHERE prev_time IS NOT NULL AND epoch_us(event_time) - epoch_us(prev_time) > 1000000
"""

RESOLUTION_CHANGES_SQL = _PARSED + _IDENTITIES + r""",
g AS (
  SELECT camera_id, event_time, frame_id, height, width,
         lag(height) OVER w AS prev_height, lag(width) OVER w AS prev_width,
         row_number() OVER w AS n
  FROM ids WINDOW w AS (PARTITION BY camera_id ORDER BY event_time, frame_id)
)
SELECT camera_id, event_time, frame_id, prev_height, prev_width, height, width
FROM g WHERE n > 1 AND (height <> prev_height OR width <> prev_width)
"""

FROZEN_FEED_RUNS_SQL = _PARSED + _IDENTITIES + r""",
g AS (
  SELECT *, CASE WHEN lag(digest) OVER w = digest AND lag(height) OVER w = height AND lag(width) OVER w = width
                 THEN 0 ELSE 1 END AS new_run
  FROM ids WINDOW w AS (PARTITION BY camera_id ORDER BY event_time, frame_id)
),
r AS (SELECT *, sum(new_run) OVER (PARTITION BY camera_id ORDER BY event_time, frame_id ROWS UNBOUNDED PRECEDING) AS grp FROM g)
SELECT camera_id, min(event_time) AS start_time, max(event_time) AS end_time, count(*)::BIGINT AS frames,
       first(frame_id ORDER BY event_time, frame_id) AS first_frame_id,
       last(frame_id ORDER BY event_time, frame_id) AS last_frame_id
FROM r GROUP BY camera_id, grp HAVING count(*) >= 10
"""

FACE_EPISODES_SQL = _PARSED + _IDENTITIES + r""",
g AS (
  SELECT camera_id, event_time, frame_id,
         CASE WHEN lag(event_time) OVER w IS NULL
                OR epoch_us(event_time) - epoch_us(lag(event_time) OVER w) > 2000000 THEN 1 ELSE 0 END AS new_ep
  FROM ids WHERE face = 1 WINDOW w AS (PARTITION BY camera_id ORDER BY event_time, frame_id)
),
r AS (SELECT *, sum(new_ep) OVER (PARTITION BY camera_id ORDER BY event_time, frame_id ROWS UNBOUNDED PRECEDING) - 1 AS ep FROM g)
SELECT camera_id, ep::BIGINT AS episode_no, min(event_time) AS start_time, max(event_time) AS end_time,
       count(*)::BIGINT AS face_frames
FROM r GROUP BY camera_id, ep
"""

_ARRIVALS = r""",
arr AS (
  SELECT *,
    row_number() OVER (PARTITION BY camera_id ORDER BY broker_time, kafka_partition, kafka_offset) AS arrival_n,
    count(*) OVER (PARTITION BY camera_id) AS total
  FROM valid
),
blk AS (
  SELECT *, (arrival_n - 1) // 101 AS block_id,
         total >= 101 * ((arrival_n - 1) // 101 + 1) + 1 AS released
  FROM arr
),
ord AS (
  SELECT *, CASE WHEN released THEN block_id * 101
              + row_number() OVER (PARTITION BY camera_id, block_id ORDER BY frame_id, arrival_n) - 1 END AS play_seq
  FROM blk
)
"""

OUT_OF_ORDER_ARRIVALS_SQL = _PARSED + _ARRIVALS + r""",
m AS (
  SELECT *, max(event_time) OVER (PARTITION BY camera_id ORDER BY broker_time, kafka_partition, kafka_offset
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max_time
  FROM arr
)
SELECT camera_id, arrival_n::BIGINT AS arrival_n, frame_id, event_time, prior_max_time,
       epoch_us(prior_max_time) - epoch_us(event_time) AS behind_us
FROM m WHERE prior_max_time > event_time
"""

REORDERED_FRAMES_SQL = _PARSED + _ARRIVALS + r"""
SELECT camera_id, arrival_n::BIGINT AS arrival_n, block_id::BIGINT AS block_id, released,
       play_seq::BIGINT AS play_seq, frame_id, kafka_partition, kafka_offset
FROM ord
"""

RELEASED_FRAMES_SQL = _PARSED + _ARRIVALS + r"""
SELECT camera_id, arrival_n::BIGINT AS arrival_n, block_id::BIGINT AS block_id, play_seq::BIGINT AS play_seq,
       frame_id, event_time, kafka_partition, kafka_offset
FROM ord WHERE released
"""

REORDER_RELEASE_LAG_SQL = _PARSED + _ARRIVALS + r"""
SELECT o.camera_id, o.arrival_n::BIGINT AS arrival_n, o.frame_id, r.broker_time AS release_time,
       epoch_us(r.broker_time) - epoch_us(o.broker_time) AS hold_us,
       epoch_us(r.broker_time) - epoch_us(o.event_time) AS capture_lag_us
FROM ord o JOIN arr r ON r.camera_id = o.camera_id AND r.arrival_n = 101 * (o.block_id + 1) + 1
WHERE o.released
"""

_PLAYBACK = r"""
WITH ev AS (
  SELECT * FROM player_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY seq) = 1
),
d AS (
  SELECT *, sum(coalesce(delta, 0)) OVER (PARTITION BY session_id ORDER BY seq, event_id ROWS UNBOUNDED PRECEDING) AS depth
  FROM ev
),
st AS (
  SELECT *, coalesce(last_value(CASE WHEN depth > 100 THEN true WHEN depth < 20 THEN false END IGNORE NULLS)
                       OVER (PARTITION BY session_id ORDER BY seq, event_id ROWS UNBOUNDED PRECEDING), false) AS playing
  FROM d
)
"""

BUFFER_DEPTH_SQL = _PLAYBACK + r"""
SELECT event_id, session_id, camera_id, seq, event_time, delta, depth::BIGINT AS depth FROM d
"""

BUFFER_STATE_SQL = _PLAYBACK + r"""
SELECT event_id, session_id, seq, depth::BIGINT AS depth, playing FROM st
"""

BUFFER_STALL_INTERVALS_SQL = _PLAYBACK + r""",
g AS (
  SELECT *, sum(CASE WHEN playing THEN 1 ELSE 0 END)
              OVER (PARTITION BY session_id ORDER BY seq, event_id ROWS UNBOUNDED PRECEDING) AS plays
  FROM st
)
SELECT session_id, min(seq) AS first_seq, max(seq) AS last_seq, min(camera_id) AS camera_id,
       count(*)::BIGINT AS events, min(event_time) AS start_time, max(event_time) AS end_time,
       plays = 0 AS initial
FROM g WHERE NOT playing GROUP BY session_id, plays
"""

PLAYBACK_SESSION_SUMMARY_SQL = _PLAYBACK + r""",
t AS (
  SELECT *, CASE WHEN lag(playing) OVER (PARTITION BY session_id ORDER BY seq, event_id) AND NOT playing
                 THEN 1 ELSE 0 END AS stall
  FROM st
)
SELECT session_id, min(camera_id) AS camera_id, count(*)::BIGINT AS events,
       count(*) FILTER (WHERE delta = 1)::BIGINT AS queued,
       count(*) FILTER (WHERE delta = -1)::BIGINT AS shown,
       count(*) FILTER (WHERE delta IS NULL)::BIGINT AS unknown,
       max(depth)::BIGINT AS max_depth,
       last(depth ORDER BY seq, event_id)::BIGINT AS final_depth,
       sum(stall)::BIGINT AS stalls,
       min(event_time) AS first_time, max(event_time) AS last_time
FROM t GROUP BY session_id
"""

_CAPTURE = r"""
WITH lines AS (
  SELECT * FROM capture_logs QUALIFY row_number() OVER (PARTITION BY log_path, line_no ORDER BY line) = 1
),
c AS (SELECT *, regexp_replace(line, '^\s+|\s+$', '', 'g') AS clean FROM lines),
p AS (
  SELECT log_path, line_no, camera_id,
    CASE WHEN regexp_full_match(clean, '[0-9]+(\.[0-9]+)? [0-9]+') AND TRY_CAST(split_part(clean, ' ', 2) AS BIGINT) IS NOT NULL
         THEN make_timestamp(CAST(ROUND(CAST(split_part(clean, ' ', 1) AS DECIMAL(38, 9)) * 1000000) AS BIGINT)) END AS event_time,
    CASE WHEN regexp_full_match(clean, '[0-9]+(\.[0-9]+)? [0-9]+')
         THEN TRY_CAST(split_part(clean, ' ', 2) AS BIGINT) END AS frame_id
  FROM c
),
parsed AS (
  SELECT *, event_time IS NOT NULL AND frame_id IS NOT NULL AS ok,
         min(event_time) OVER (PARTITION BY log_path) AS run_start
  FROM p
)
"""

CAPTURE_LOG_PARSE_SQL = _CAPTURE + r"""
SELECT log_path, line_no, camera_id, event_time, frame_id, ok, run_start FROM parsed
"""

CAPTURE_RATE_BY_RUN_SQL = _CAPTURE + r""",
g AS (
  SELECT *, (epoch_us(event_time) - epoch_us(lag(event_time) OVER (PARTITION BY log_path ORDER BY event_time, line_no))) / 1000.0 AS gap_ms
  FROM parsed WHERE ok
),
a AS (
  SELECT log_path, min(camera_id) AS camera_id, count(*)::BIGINT AS frames, min(event_time) AS first_time,
         max(event_time) AS last_time, (epoch_us(max(event_time)) - epoch_us(min(event_time))) / 1e6 AS duration_s,
         max(gap_ms) AS max_gap_ms
  FROM g GROUP BY log_path
)
SELECT log_path, camera_id, frames, first_time, last_time, duration_s,
       CASE WHEN duration_s > 0 THEN (frames - 1) / duration_s END AS fps, max_gap_ms
FROM a
"""

DELIVERY_LOSS_BY_RUN_SQL = _PARSED + ",\n" + _CAPTURE.replace("WITH lines", "lines", 1) + r""",
caps AS (SELECT DISTINCT log_path, camera_id, frame_id, event_time FROM parsed WHERE ok),
hits AS (SELECT DISTINCT camera_id, frame_id, event_time FROM valid),
j AS (
  SELECT caps.*, hits.camera_id IS NOT NULL AS hit FROM caps LEFT JOIN hits
    ON caps.camera_id = hits.camera_id AND caps.frame_id = hits.frame_id AND caps.event_time = hits.event_time
)
SELECT p.log_path, coalesce(min(j.camera_id), min(p.camera_id)) AS camera_id, count(j.log_path)::BIGINT AS logged,
       count(*) FILTER (WHERE hit)::BIGINT AS delivered, count(*) FILTER (WHERE NOT hit)::BIGINT AS lost,
       coalesce(list_sort(list(frame_id) FILTER (WHERE NOT hit)), []) AS lost_ids
FROM (SELECT log_path, min(camera_id) AS camera_id FROM parsed GROUP BY log_path) p
LEFT JOIN j ON j.log_path = p.log_path GROUP BY p.log_path
"""

CAPTURE_LOG_RECORDS_SQL = _PARSED + r"""
SELECT DISTINCT camera_id, frame_id, event_time,
       printf('%d.%06d %d', epoch_us(event_time) // 1000000, epoch_us(event_time) % 1000000, frame_id) AS line
FROM valid
"""

CLIP_INTEGRITY_REPORT_SQL = r"""
WITH c AS (
  SELECT clip_id, count(*)::BIGINT AS listed, any_value(camera_id) AS camera_id, any_value(fps) AS fps,
         any_value(CAST(height AS BIGINT) * width * 3) AS frame_bytes, max(octet_length(content))::BIGINT AS content_bytes
  FROM video_clips GROUP BY clip_id
)
SELECT clip_id, camera_id, listed, frame_bytes, content_bytes,
       CASE WHEN content_bytes IS NULL THEN 0 ELSE content_bytes // frame_bytes END::BIGINT AS complete_frames,
       CASE WHEN content_bytes IS NULL THEN 0 ELSE content_bytes % frame_bytes END::BIGINT AS trailing_bytes,
       (CASE WHEN content_bytes IS NULL THEN 0 ELSE content_bytes // frame_bytes END) / fps AS duration_s,
       CASE WHEN content_bytes IS NULL THEN 'missing' WHEN content_bytes = 0 THEN 'empty'
            WHEN content_bytes % frame_bytes > 0 THEN 'partial' ELSE 'ok' END AS status
FROM c
"""

NUMBERED_CLIP_FRAMES_SQL = r"""
WITH c AS (
  SELECT * FROM video_clips WHERE start_time IS NOT NULL AND content IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY clip_id ORDER BY path) = 1
),
f AS (
  SELECT clip_id, camera_id, start_time, fps, unnest(range(0, octet_length(content) // (CAST(height AS BIGINT) * width * 3))) AS frame_index
  FROM c
),
t AS (
  SELECT clip_id, frame_index, camera_id,
         make_timestamp(epoch_us(start_time) + CAST(floor(frame_index * 1e6 / fps) AS BIGINT)) AS event_time
  FROM f
)
SELECT clip_id, frame_index, camera_id, event_time,
       (row_number() OVER (PARTITION BY camera_id ORDER BY event_time, clip_id, frame_index) - 1)::BIGINT AS frame_id
FROM t
"""

ARCHIVED_FRAMES_SQL = _PARSED + r"""
SELECT topic, kafka_partition, kafka_offset, camera_id, frame_id, event_time, height, width, face, payload,
       CAST(event_time AS DATE) AS event_date, CAST(hour(event_time) AS INTEGER) AS event_hour
FROM valid
"""

MERGED_ARCHIVE_SQL = _PARSED + r"""
SELECT camera_id, frame_id, event_time, height, width,
       max(face) OVER (PARTITION BY camera_id, frame_id, event_time) AS face,
       payload, broker_time AS first_broker_time
FROM valid
QUALIFY row_number() OVER (PARTITION BY camera_id, frame_id, event_time
                           ORDER BY broker_time, kafka_partition, kafka_offset) = 1
"""

PUBLISHED_FRAMES_SQL = _PARSED + r"""
SELECT camera_id, frame_id, event_time, height, width, face, payload FROM valid
"""

DECODED_FRAMES_SQL = _PARSED + r"""
SELECT topic, kafka_partition, kafka_offset, camera_id, frame_id,
       CASE WHEN error IS NULL THEN height END AS image_height,
       CASE WHEN error IS NULL THEN width END AS image_width,
       CASE WHEN error IS NULL THEN 3 END AS n_channels,
       CASE WHEN error IS NULL THEN 16 END AS mode,
       CASE WHEN error IS NULL THEN from_base64(_data) END AS data, error
FROM records WHERE error IS NULL OR error = 'bad_image'
"""

# Job name -> reference statement.
BY_JOB = {
    "read_frame_messages": READ_FRAME_MESSAGES_SQL,
    "parse_frame_messages": PARSE_FRAME_MESSAGES_SQL,
    "quarantine_bad_messages": QUARANTINED_RECORDS_SQL,
    "filter_face_frames": FACE_FRAMES_SQL,
    "face_counts": FACE_COUNTS_SQL,
    "top_face_cameras": TOP_FACE_CAMERAS_SQL,
    "face_counts_windowed": FACE_COUNTS_WINDOWED_SQL,
    "face_counts_per_batch": FACE_COUNTS_BY_ARRIVAL_SQL,
    "write_face_counts": FACE_COUNT_LINES_SQL,
    "hourly_face_ratio": HOURLY_FACE_RATIO_SQL,
    "camera_summary": CAMERA_SUMMARY_SQL,
    "clock_skew_by_camera": CLOCK_SKEW_BY_CAMERA_SQL,
    "late_frame_report": LATE_FRAMES_SQL,
    "duplicate_deliveries": DUPLICATE_DELIVERIES_SQL,
    "partition_load_hourly": PARTITION_LOAD_HOURLY_SQL,
    "latest_frame_per_camera": LATEST_FRAME_PER_CAMERA_SQL,
    "dedupe_frames": DEDUPED_FRAMES_SQL,
    "collector_runs": COLLECTOR_RUNS_SQL,
    "frame_gaps": FRAME_GAPS_SQL,
    "resolution_changes": RESOLUTION_CHANGES_SQL,
    "frozen_feed_runs": FROZEN_FEED_RUNS_SQL,
    "face_episodes": FACE_EPISODES_SQL,
    "out_of_order_arrivals": OUT_OF_ORDER_ARRIVALS_SQL,
    "reorder_frames": REORDERED_FRAMES_SQL,
    "viewer_reorder_stream": RELEASED_FRAMES_SQL,
    "reorder_release_lag": REORDER_RELEASE_LAG_SQL,
    "buffer_depth": BUFFER_DEPTH_SQL,
    "buffer_state": BUFFER_STATE_SQL,
    "buffer_depth_stream": BUFFER_STATE_SQL,
    "buffer_stall_intervals": BUFFER_STALL_INTERVALS_SQL,
    "playback_session_summary": PLAYBACK_SESSION_SUMMARY_SQL,
    "capture_log_parse": CAPTURE_LOG_PARSE_SQL,
    "capture_rate_by_run": CAPTURE_RATE_BY_RUN_SQL,
    "delivery_loss_by_run": DELIVERY_LOSS_BY_RUN_SQL,
    "capture_log_records": CAPTURE_LOG_RECORDS_SQL,
    "clip_integrity_report": CLIP_INTEGRITY_REPORT_SQL,
    "number_frames": NUMBERED_CLIP_FRAMES_SQL,
    "archive_frames_by_hour": ARCHIVED_FRAMES_SQL,
    "upsert_frame_archive": MERGED_ARCHIVE_SQL,
    "write_frame_messages": PUBLISHED_FRAMES_SQL,
    "decode_frames": DECODED_FRAMES_SQL,
}
