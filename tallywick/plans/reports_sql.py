"""DuckDB reference queries for the report jobs."""

from __future__ import annotations

from tallywick.plans.kpis_sql import (
    AUDIENCE_OVERLAP,
    FEED_DAILY_KPIS,
    MESSENGER_DAILY_KPIS,
    TOP_POSTS,
    post_ranking,
)
from tallywick.plans.shared_sql import LAST_TWO_WEEKS, percent

_TOP_POSTS_SUMMARY = f"""
    SELECT day, count(*) AS n_posts,
           string_agg(post_id || ' (' || n_views || ' views)', ', ' ORDER BY position)
               FILTER (position <= 3) AS top_posts
    FROM ({post_ranking(LAST_TWO_WEEKS)}) GROUP BY day"""

ALL_REPORTS_RUN = f"""
    SELECT day, coalesce(f.n_users, 0) AS feed_dau, coalesce(n_views, 0) AS views,
           coalesce(n_likes, 0) AS likes, ctr, coalesce(top_posts, '') AS top_posts,
           coalesce(m.n_users, 0) AS messenger_dau, coalesce(n_messages, 0) AS messages,
           coalesce(feed_only, 0) AS feed_only, coalesce(messenger_only, 0) AS messenger_only,
           coalesce(both_services, 0) AS both_services, coalesce(total_dau, 0) AS total_dau
    FROM ({FEED_DAILY_KPIS}) f
    FULL JOIN ({MESSENGER_DAILY_KPIS}) m USING (day)
    LEFT JOIN ({AUDIENCE_OVERLAP}) USING (day)
    LEFT JOIN ({_TOP_POSTS_SUMMARY}) USING (day)
    ORDER BY day DESC LIMIT 1"""

FEED_REPORT = f"""
    SELECT *, concat_ws(chr(10),
        '<b>Feed service</b> report for <u>yesterday</u> (' || day || '):',
        'DAU = ' || n_users,
        'Number of views = ' || n_views,
        'Number of likes = ' || n_likes,
        'CTR = ' || coalesce({percent("n_likes", "n_views", 1)}, 'n/a')) AS text
    FROM ({FEED_DAILY_KPIS}) ORDER BY day DESC LIMIT 1"""

TOP_POSTS_REPORT = f"""
    SELECT *, '<b>Top3 viewed posts</b> in Feed for <u>yesterday</u> (2024-01-29) are: '
        || top_posts || '.' || chr(10)
        || 'Please see the full report on posts in the attachment.' AS text
    FROM ({_TOP_POSTS_SUMMARY}) WHERE day = DATE '2024-01-29'"""

COMBINED_REPORT = f"""
    SELECT day, feed_only, messenger_only, both_services, total_dau, messenger_dau, messages,
        concat_ws(chr(10),
            '<b>Combined report</b> for yesterday (' || day || '):',
            'DAU of the app = ' || total_dau || ', among which ' || messenger_only
                || ' used messenger only, ' || feed_only || ' used feed only and '
                || both_services || ' used both.',
            '<b>Messenger app</b>',
            'DAU = ' || messenger_dau || ', messages sent = ' || messages,
            'To get detailed updates on <i>Feed service</i> please subscribe for the '
                || 'respective report.') AS text
    FROM ({ALL_REPORTS_RUN})"""

TOP_POSTS_CSV_EXPORT = TOP_POSTS
