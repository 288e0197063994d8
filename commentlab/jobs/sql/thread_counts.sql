SELECT root_id, n_comments, n_toxic FROM (@thread_toxicity@)
