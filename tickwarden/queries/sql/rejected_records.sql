SELECT seq, pos, venue, reason, payload FROM {{feed_records}} WHERE reason IS NOT NULL
