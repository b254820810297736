SELECT mid, window_start, window_end, uids, item_ids, events, clicked, n_events FROM window_profiles
