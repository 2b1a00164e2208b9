-- The analysis base as DuckDB SQL over the raw tables. It ends in the relation
-- base_flagged: the published columns except review_id (whose suffix is a digest)
-- plus the extra stored columns. Queries append ', name as (...) select ...'.
with raw as (
  select 'app' as source_key, 'app' as entity_type, app_id as item_id, review_text as raw_text,
         cast(review_score as varchar) as raw_score, review_date as raw_date, helpful_count,
         app_version as version, crawled_at
  from app_reviews
  union all
  select 'game', 'game', game_id, review_text, review_score, review_date, helpful_count, null, crawled_at
  from game_reviews
),
cleaned as (
  select r.*, trim(regexp_replace(coalesce(raw_text, ''), '[\s\x{85}\p{Z}]+', ' ', 'g')) as review_text,
         regexp_replace(coalesce(raw_score, ''), '^[\s\x{85}\p{Z}]+|[\s\x{85}\p{Z}]+$', '', 'g') as score_txt,
         regexp_replace(raw_date, '^[\s\x{85}\p{Z}]+|[\s\x{85}\p{Z}]+$', '', 'g') as date_txt
  from raw r
),
parsed as (
  select c.*,
    trim(regexp_replace(regexp_replace(regexp_replace(lower(review_text), 'http\S+', ' ', 'g'),
         '[^a-z0-9 '']', ' ', 'g'), ' +', ' ', 'g')) as review_text_clean,
    length(review_text) as review_text_length,
    case when raw_score is not null and regexp_full_match(score_txt, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
         then greatest(1.0, least(5.0, cast(score_txt as double))) end as review_score,
    coalesce(try_strptime(date_txt, '%Y-%m-%d %H:%M:%S'),
             case when regexp_full_match(date_txt, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  then try_strptime(date_txt, '%Y-%m-%d') end) as review_date
  from cleaned c
),
threshold as (
  select coalesce(cast(floor(quantile_cont(review_text_length, 0.995)) as integer), 0) as max_len
  from parsed where review_text_clean <> ''
),
ranked as (
  select p.*,
    row_number() over (partition by source_key, item_id, review_date, review_score, review_text_clean
                       order by crawled_at desc, coalesce(helpful_count, 0) desc, review_text asc) as rn,
    count(*) over (partition by source_key, item_id, review_date, review_score, review_text_clean) as copies
  from parsed p
),
items_raw as (
  select 'app' as source_key, app_id as item_id, app_name as name, categories, downloads, ratings_count,
         score, updated_at from app_info
  union all
  select 'game', game_id, game_name, categories, downloads, ratings_count, score, updated_at from game_info
),
items as (
  select source_key, item_id, title, categories, downloads from (
    select i.*, trim(regexp_replace(coalesce(name, ''), '[\s\x{85}\p{Z}]+', ' ', 'g')) as title,
      row_number() over (partition by source_key, item_id order by
        case when regexp_full_match(regexp_replace(updated_at, '^[\s\x{85}\p{Z}]+|[\s\x{85}\p{Z}]+$', '', 'g'),
                                    '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             then try_strptime(regexp_replace(updated_at, '^[\s\x{85}\p{Z}]+|[\s\x{85}\p{Z}]+$', '', 'g'), '%Y-%m-%d')
        end desc nulls last,
        ratings_count desc nulls last, score desc nulls last,
        trim(regexp_replace(coalesce(name, ''), '[\s\x{85}\p{Z}]+', ' ', 'g')) asc) as rn
    from items_raw i) where rn = 1
),
tagged as (
  select source_key, item_id, title, downloads,
    list_filter(list_transform(string_split(coalesce(categories, ''), ','),
                               lambda t: trim(regexp_replace(t, '[\s\x{85}\p{Z}]+', ' ', 'g'))),
                lambda t: t <> '' and not starts_with(t, '#')) as tags
  from items
),
dim as (
  select source_key, item_id, title, downloads,
    coalesce(list_filter(tags, lambda t: lower(t) not in ('single player', 'multiplayer', 'offline', 'online',
        'stylized', 'competitive multiplayer', 'casual', 'abstract', 'abstract graphics', 'business tools',
        'budgeting tools', 'offline play'))[1], tags[1], 'Unknown') as primary_category
  from tagged
),
deduped as (
  select row_number() over () as rid, r.source_key, r.entity_type, r.item_id,
    coalesce(d.title, '') as title, coalesce(d.primary_category, 'Unknown') as primary_category,
    r.review_text, r.review_text_clean, r.review_score, r.review_date,
    cast(coalesce(r.helpful_count, 0) as bigint) as helpful_count, r.review_text_length,
    len(list_filter(string_split(r.review_text_clean, ' '), lambda x: x <> '')) as review_word_count,
    r.review_text_clean = '' as is_empty_review, r.version,
    cast(coalesce(d.downloads, 0) as bigint) as downloads, r.crawled_at, r.copies
  from ranked r left join dim d on r.source_key = d.source_key and r.item_id = d.item_id
  where r.rn = 1
),
toks as (
  select rid, regexp_extract_all(lower(review_text), '[\p{L}\p{N}'']+') as tk from deduped
),
tok_rows as (
  select rid, tk, unnest(tk) as t, unnest(range(1, len(tk) + 1)) as i from toks
),
sums as (
  select rid, sum(case when len(list_filter(tk[greatest(i - 3, 1):i - 1], lambda x: x in
      ('not', 'no', 'never', 'cannot', 'isn''t', 'don''t', 'doesn''t', 'won''t', 'can''t', 'didn''t'))) > 0
      then -l.valence else l.valence end) as s
  from tok_rows join sentiment_lexicon l on l.word = tok_rows.t
  group by rid
),
scored as (
  select d.*, case when d.review_text = '' then 0.0
                   else coalesce(s.s / sqrt(s.s * s.s + 15), 0.0) end as text_sentiment_score
  from deduped d left join sums s on d.rid = s.rid
),
base as (
  select s.* exclude (rid),
    case when review_score is null then 'unknown' when review_score <= 2 then 'low'
         when review_score >= 4 then 'high' else 'neutral' end as rating_bucket,
    case when review_score is null then 'unknown' when review_score <= 2 then 'negative'
         when review_score >= 4 then 'positive' else 'neutral' end as rating_sentiment,
    coalesce(review_score <= 2, false) as is_low_score,
    coalesce(review_score >= 4, false) as is_high_score,
    case when review_text = '' then 'unknown' when text_sentiment_score >= 0.2 then 'positive'
         when text_sentiment_score <= -0.2 then 'negative' else 'neutral' end as text_sentiment_label,
    is_empty_review or review_text_length < 3 or review_text_length > (select max_len from threshold)
      as is_abnormal_text,
    strftime(review_date, '%Y-%m') as review_month
  from scored s
),
base_flagged as (
  select *, (rating_sentiment = 'positive' and text_sentiment_label = 'negative')
         or (rating_sentiment = 'negative' and text_sentiment_label = 'positive') as sentiment_mismatch_flag
  from base
)
