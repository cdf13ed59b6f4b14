-- uses: refresh_all
SELECT *, if(step IN ('transform', 'dq'), 2, 1)::BIGINT AS attempt FROM refresh_all
