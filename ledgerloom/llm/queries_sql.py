"""Brute-force DuckDB reference implementations of the corpus queries expressible in SQL."""

LINE_DEDUP = r"""
with lines as (
    select doc_id, unnest(parts) as line, generate_subscripts(parts, 1) - 1 as number
    from (select doc_id, string_split(text, chr(10)) as parts from documents)
),
filled as (
    select doc_id, number, regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g') as content
    from lines where regexp_matches(line, '[^ \t-\r]')
),
marked as (
    select doc_id, number,
        row_number() over (partition by content order by doc_id, number) > 1 as is_cut
    from filled
),
runs as (
    select doc_id, min(number)::int as first, max(number)::int + 1 as stop
    from (
        select *, sum((not is_cut)::int) over (partition by doc_id order by number) as island
        from marked
    )
    where is_cut group by doc_id, island
),
triples as (
    select *, lead(content) over in_text as second, lead(content, 2) over in_text as third
    from filled window in_text as (partition by doc_id order by number)
),
starts as (
    select doc_id, number, third is not null and row_number() over (
        partition by content, second, third order by doc_id, number) > 1 as is_repeat
    from triples
),
covered as (
    select doc_id, number,
        bool_or(is_repeat) over (partition by doc_id order by number rows 2 preceding) as is_copied
    from starts
),
blocks as (
    select doc_id, min(number)::int as first, max(number)::int + 1 as stop
    from (
        select *, sum((not is_copied)::int) over (partition by doc_id order by number) as island
        from covered
    )
    where is_copied group by doc_id, island
),
copied as (
    select doc_id, list({'start': first, 'end': stop} order by first) as copied_blocks
    from blocks group by doc_id
),
rests as (
    select doc_id, string_agg(line, chr(10) order by number) as rest
    from lines
    where not exists (
        select 1 from runs where runs.doc_id = lines.doc_id and number >= first and number < stop
    )
    group by doc_id
),
removed as (
    select doc_id, list({'start': first, 'end': stop} order by first) as removed_runs,
        sum(stop - first) as removed_lines
    from runs group by doc_id
)
select doc_id, case when text is not null then coalesce(rest, '') end as text,
    coalesce(removed_runs, []) as removed_runs, coalesce(removed_lines, 0)::bigint as removed_lines,
    coalesce(copied_blocks, []) as copied_blocks
from documents left join rests using (doc_id) left join removed using (doc_id)
    left join copied using (doc_id)
"""

URL_VERDICTS = r"""
with sites(site_host, site_path, verdict) as (values
    ('org', '/', 'allow'),
    ('example.org', '/es/', 'block'),
    ('example.org', '/en/1', 'block'),
    ('com', '/fr/', 'allow'),
    ('com', '/de/', 'block')
),
patterns(pattern, regex) as (values
    ('||ads.', '^[^/?#]*://([^/?#]*\.)?ads\.'),
    ('||casino.', '^[^/?#]*://([^/?#]*\.)?casino\.'),
    ('||casino-', '^[^/?#]*://([^/?#]*\.)?casino-'),
    ('-casino.', '-casino\.'),
    ('-pills.', '-pills\.'),
    ('||spam-', '^[^/?#]*://([^/?#]*\.)?spam-'),
    ('.xxx^', '\.xxx([^a-z0-9_.%-]|$)'),
    ('/banners/*.gif^', '/banners/.*\.gif([^a-z0-9_.%-]|$)'),
    ('/cgi-bin/', '/cgi-bin/'),
    ('/wp-admin/', '/wp-admin/'),
    ('/wp-login.php^', '/wp-login\.php([^a-z0-9_.%-]|$)'),
    ('.apk|', '\.apk$'),
    ('.exe|', '\.exe$'),
    ('^phpsessid=', '[^a-z0-9_.%-]phpsessid='),
    ('^replytocom=', '[^a-z0-9_.%-]replytocom=')
),
parts as (
    select page_id,
        translate(coalesce(url, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            as lowered,
        regexp_extract(lowered, '://([^/?#]*)', 1) as host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) as path
    from pages
),
fitted as (
    select page_id, host, path,
        (select {'rule': site_host || site_path, 'verdict': verdict} from sites
         where ends_with('.' || host, '.' || site_host) and starts_with(path, site_path)
         order by length(site_host || site_path) desc limit 1) as site,
        (select pattern from patterns where regexp_matches(lowered, regex, 's')
         order by length(pattern) desc, pattern limit 1) as blocked_by
    from parts
)
select page_id, host, path, site.rule as rule,
    coalesce(site.verdict, if(blocked_by is null, 'allow', 'block')) as verdict,
    if(site is null, blocked_by, null) as pattern
from fitted
"""
