"""Registry of the named jobs, for running them by name (see ``python -m quarry --list``)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quarry.plans import election, logs, members, pageviews, posts, sales, social, songs, text, topics, users
from quarry.streaming import logs as log_streams
from quarry.streaming import posts as post_streams

Job = Callable[[SparkSession, str], DataFrame]

# Each job reads the tables below a root folder and returns its result.
JOBS: dict[str, Job] = {
    "access_log_parse": logs.access_log_parse,
    "log_parse_summary": logs.log_parse_summary,
    "log_size_stats": logs.log_size_stats,
    "log_status_counts": logs.log_status_counts,
    "log_frequent_hosts": logs.log_frequent_hosts,
    "log_top_endpoints": logs.log_top_endpoints,
    "log_top_non200_endpoints": logs.log_top_non200_endpoints,
    "log_unique_hosts": logs.log_unique_hosts,
    "log_unique_hosts_approx": logs.log_unique_hosts_approx,
    "log_daily_unique_hosts": logs.log_daily_unique_hosts,
    "log_daily_unique_hosts_approx": logs.log_daily_unique_hosts_approx,
    "log_daily_requests_per_host": logs.log_daily_requests_per_host,
    "log_404_count": logs.log_404_count,
    "log_404_endpoints": logs.log_404_endpoints,
    "log_404_top_endpoints": logs.log_404_top_endpoints,
    "log_404_top_hosts": logs.log_404_top_hosts,
    "log_404_by_day": logs.log_404_by_day,
    "log_404_top_days": logs.log_404_top_days,
    "log_404_by_hour": logs.log_404_by_hour,
    "log_reject_sample": logs.log_reject_sample,
    "log_top_hosts": logs.log_top_hosts,
    "log_hourly_requests": logs.log_hourly_requests,
    "song_tag_popularity": songs.song_tag_popularity,
    "member_mutual_follows": social.member_mutual_follows,
    "senior_members": social.senior_members,
    "ballot_candidates": election.ballot_candidates,
    "ballot_orders": election.ballot_orders_sorted,
    "ballot_order_labels": election.ballot_order_labels,
    "ballot_votes_total": election.ballot_votes_total,
    "ballot_votes_cast": election.ballot_votes_cast,
    "ballot_top_precinct": election.ballot_top_precinct,
    "election_summary_json": election.election_summary_json,
    "ballot_json_to_parquet": election.ballot_json_to_parquet,
    "members_teenagers": members.members_teenagers,
    "members_age_plus_one": members.members_age_plus_one,
    "members_by_age": members.members_by_age,
    "pagecount_records": pageviews.pagecount_records,
    "pageview_line_counts": pageviews.pageview_line_counts,
    "english_pageviews_by_day": pageviews.english_pageviews_by_day,
    "wide_column_rows": sales.wide_column_rows,
    "daily_sales_cells": sales.daily_sales_cells,
    "xml_user_attributes": users.xml_user_attributes,
    "top_ten_reputation_cells": users.top_ten_reputation_cells,
    "top_ten_users_with_ties": users.top_ten_users_with_ties,
    "word_count_files": text.word_count_files,
    "word_count_normalized": text.word_count_normalized,
    "token_totals": text.token_totals_job,
    "top_words_last": text.top_words_last,
    "top_words_frequent": text.top_words_frequent,
    "numbered_lines": text.numbered_lines_job,
    "follow_graph_vertices": social.follow_graph_vertices,
    "member_in_degrees": social.member_in_degrees,
    "member_out_degrees": social.member_out_degrees,
    "member_degree_profile": social.member_degree_profile,
    "balanced_members": social.balanced_members,
    "follow_lines": social.follow_lines,
    "strong_follow_lines": social.strong_follow_lines,
    "oldest_follower": social.oldest_follower,
    "avg_follower_age": social.avg_follower_age,
    "senior_components": social.senior_components,
    "tag_dictionary": songs.tag_dictionary_job,
    "song_tag_sets": songs.song_tag_sets_job,
    "song_pairs_jaccard": songs.song_pairs_jaccard,
    "similar_songs_graph": songs.similar_songs_graph,
    "price_quote_usd": posts.price_quote_usd,
    "post_sentences": posts.post_sentences,
    "sentence_scores": posts.sentence_scores,
    "post_sentiment": posts.post_sentiment,
    "post_price_asof": posts.post_price_asof,
    "dash_total": posts.dash_total_job,
    "dash_sentiment_counts": posts.dash_sentiment_counts_job,
    "dash_sentiment_histogram": posts.dash_sentiment_histogram_job,
    "dash_avg_price": posts.dash_avg_price_job,
    "dash_avg_sentiment": posts.dash_avg_sentiment_job,
    "topic_message_pairs": topics.topic_message_pairs,
    "smoothed_value_per_message": topics.smoothed_value_per_message,
    "keyed_smoothing_stream": topics.keyed_smoothing_stream,
    "smoothed_message_stream": topics.smoothed_message_stream,
    "message_jump_alerts": topics.message_jump_alerts,
    "keyword_posts_stream": post_streams.keyword_posts_stream,
    "sentiment_stream_documents": post_streams.sentiment_stream_documents,
    "batch_price_stamp": post_streams.batch_price_stamp,
    "batch_preview_sql": post_streams.batch_preview_sql,
    "log_sessions": logs.log_sessions,
    "log_page_transitions": logs.log_page_transitions,
    "log_weekly_hosts": logs.log_weekly_hosts,
    "ballot_precinct_outliers": election.ballot_precinct_outliers,
    "member_clustering": social.member_clustering,
    "log_error_rate_stream": log_streams.log_error_rate_stream,
    "follow_pagerank": social.follow_pagerank,
    "follow_suggestions": social.follow_suggestions,
    "song_clusters": songs.song_clusters,
    "document_top_terms": text.document_top_terms,
    "trending_pages": pageviews.trending_pages,
    "pageview_messages": pageviews.pageview_messages,
    "sentiment_price_lead": posts.sentiment_price_lead_job,
    "sentiment_model_scores": posts.sentiment_model_scores,
}
