SELECT event_id, wiki, title, target, final_title, hops FROM followed_moves
